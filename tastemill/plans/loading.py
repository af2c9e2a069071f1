"""Load ratings into a store, merge changes into them, and export them as a matrix."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tastemill.operators.changes import change_rejection_reason, latest_changes
from tastemill.operators.core import filter_k_core
from tastemill.operators.encoding import decode_ratings, dense_index, encode_ratings
from tastemill.operators.joins import Lookup
from tastemill.operators.ratings import RATING_KEYS, clean_ratings
from tastemill.sources.archive import with_archived_names
from tastemill.sources.outputs import check_apart
from tastemill.sources.rating_csv import (
    is_readable,
    is_unreadable,
    parse_lines,
    read_delivery,
)
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore

# Header row of a ratings CSV file.
RATINGS_HEADER = ("userId", "movieId", "rating")


def load_ratings(
    store: TableStore, input_path: str, archive: DataFrame | None = None
) -> DataFrame:
    """Overwrite the ``ratings`` and ``quarantine`` tables from CSV files and return the ratings.

    If the files were restored from an ``archive`` of lines, quarantined rows use the archived
    file names.
    """
    check_apart(store.spark, input_path, store.path)
    rows, malformed_lines = read_delivery(store.spark, input_path)
    if archive is not None:
        malformed_lines = with_archived_names(malformed_lines, archive)
    return store_ratings(store, clean_ratings(rows), quarantine=malformed_lines)


def store_ratings(
    store: TableStore, ratings: DataFrame, quarantine: DataFrame | None = None
) -> DataFrame:
    """Overwrite the ``ratings`` table and drop the record of previously merged changes."""
    with store.transaction():
        if quarantine is not None:
            store.replace("quarantine", quarantine)
        store.drop("edits")
        return store.replace("ratings", ratings)


def write_changes(store: TableStore, changes: DataFrame) -> None:
    """Apply one change per user-movie pair to ``ratings`` within the caller's transaction."""
    upserts = changes.filter("NOT removed").select(*RATING_KEYS, "rating")
    store.upsert("ratings", upserts, RATING_KEYS, delete=changes.filter("removed"))


def merge_changes(store: TableStore, changes: DataFrame) -> None:
    """Merge a change feed's upserts and deletes into the ``ratings`` table in a single commit.

    The ``edits`` table tracks the latest change per user-movie pair, including tombstones, so an
    older change never overwrites a newer one and the merge is idempotent. Rejected changes are
    written to the ``ignored_changes`` table.
    """
    latest = latest_changes(changes)
    store.declare("edits", latest.withColumn("was_loaded", lit(False)).schema)
    version_sql = "struct(changed_at, change_id)"
    previous_edits = store.read("edits").selectExpr(
        *RATING_KEYS, "was_loaded", f"{version_sql} AS earlier_stamp"
    )
    newer_changes = materialize(
        latest.join(previous_edits, RATING_KEYS, "left")
        .filter(f"earlier_stamp IS NULL OR {version_sql} > earlier_stamp")
        .join(
            store.read("ratings").selectExpr(*RATING_KEYS, "true AS is_stored"),
            RATING_KEYS,
            "left",
        )
        .selectExpr(
            *latest.columns, "coalesce(was_loaded, is_stored, false) AS was_loaded"
        )
    )
    rejected_changes = changes.withColumn("reason", change_rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    with store.transaction():
        write_changes(store, newer_changes)
        store.upsert("edits", newer_changes, RATING_KEYS)
        store.upsert("ignored_changes", rejected_changes.distinct(), ["change_id"])


def read_ratings_with_origin(store: TableStore) -> DataFrame:
    """Read the ratings with an ``origin`` of ``kept`` (as loaded), ``updated`` or ``inserted``."""
    ratings = store.read("ratings")
    if "edits" not in store:
        return ratings.withColumn("origin", lit("kept"))
    edits = store.read("edits").selectExpr(
        *RATING_KEYS, "if(was_loaded, 'updated', 'inserted') AS origin"
    )
    return ratings.join(edits, RATING_KEYS, "left").fillna({"origin": "kept"})


def load_valid_files(store: TableStore, lines: DataFrame) -> DataFrame:
    """Append files with no malformed lines to the ``rows`` table and return the load manifest.

    ``lines`` has the schema of ``read_numbered_lines``. The manifest (the ``files`` table) records
    every file as accepted or rejected in the same commit as its rows. Accepted files are never
    reloaded; rejected files are revalidated in case they have been fixed.
    """
    if "files" in store:
        loaded_files = Lookup.measured(
            store.read("files").filter("accepted").select("file_name")
        )
        lines = loaded_files.attach(lines, ["file_name"], "anti")
    parsed = materialize(parse_lines(lines).drop("line"))
    is_valid = count_if(is_unreadable()) == 0
    file_statuses = parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(is_unreadable()).alias("n_bad"),
        F.min(when(is_unreadable(), col("line_no"))).alias("first_bad_line"),
        is_valid.alias("accepted"),
        when(is_valid, count_if(is_readable())).otherwise(0).alias("n_loaded"),
    )
    if "files" in store:
        file_statuses = file_statuses.subtract(store.read("files"))
    file_statuses = materialize(file_statuses)
    if "files" not in store or not file_statuses.isEmpty():
        accepted_files = Lookup.measured(
            file_statuses.filter("accepted").select("file_name")
        )
        rows = accepted_files.attach(
            parsed.filter(is_readable()), ["file_name"], "semi"
        )
        with store.transaction():
            store.append("rows", rows.drop("reason"))
            store.upsert("files", file_statuses, ["file_name"])
    return store.read("files")


def export_matrix(store: TableStore, ratings: DataFrame) -> DataFrame:
    """Write the ``cells``, ``user_index`` and ``movie_index`` tables and return the cells."""
    with store.transaction():
        user_index = store.replace("user_index", dense_index(ratings, "user"))
        movie_index = store.replace("movie_index", dense_index(ratings, "movie"))
        return store.replace("cells", encode_ratings(ratings, user_index, movie_index))


def import_matrix(store: TableStore) -> DataFrame:
    """Read the ratings written by ``export_matrix`` and restore their original ids."""
    return decode_ratings(
        store.read("cells"), store.read("user_index"), store.read("movie_index")
    )


def export_core(
    store: TableStore, ratings: DataFrame, min_movies: int, min_users: int
) -> DataFrame:
    """Apply ``filter_k_core`` to clean ratings, write it as CSV for end-to-end jobs, and return it.

    The output path is recorded in the store's ``core_folder`` metadata. A new export switches that
    path in a single commit, so jobs still reading the previous export are unaffected.
    """
    k_core = filter_k_core(ratings, min_movies, min_users)
    output_dir = f"{store.path}/core-{uuid4().hex}"
    with store.transaction(core_folder=output_dir):
        k_core.select(*RATING_KEYS, "rating").toDF(*RATINGS_HEADER).write.csv(
            output_dir, header=True
        )
    return k_core
