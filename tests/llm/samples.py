"""Small test corpora. All texts are synthetic."""

import random
import zlib

from pyspark.sql.functions import lit

from tests.helpers import LARGEST_ID, SMALLEST_ID, make_df

# Names the operators use for output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "box",
        "key",
        "size",
        "part",
        "shard",
        "Slot",
        "row",
        "row_key",
        "id",
        "node",
        "host",
    ),
    *(
        "fingerprint",
        "score",
        "toxic",
        "label",
        "language",
        "rank",
        "lane",
        "offset",
        "count",
    ),
    *("a.b", "two words"),
)

FUNCTION_WORDS = {
    "de": "der die und das mit ist".split(),
    "en": "the of and to is with".split(),
    "fr": "le les des et est dans".split(),
}
SYLLABLES = {
    "de": "sch ung keit ü ge ver lich".split(),
    "en": "th ing ly wh ed ea ow".split(),
    "fr": "eau é que ment oi ç ier".split(),
}


def generate_text(seed, n_words, language="en"):
    """Generate text that mixes pseudo-words with real function words of the given language."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS[language])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words))


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(5, 40)),
    (7, generate_text(7, 25, "de")),
    (7, generate_text(8, 25, "fr")),
    (None, generate_text(9, 30)),
    (None, None),
    (SMALLEST_ID, "ÉTÉ à  東京, 😀!\r\nIt's <|endoftext|> \x00 3.14   x"),
    (LARGEST_ID, generate_text(10, 90_000)),
]


def documents(spark, rows):
    """Build a ``doc_id, text`` DataFrame with extra columns that operators must tolerate."""
    return add_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))


def add_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def sort_by_doc_id(rows):
    """Sort ``doc_id, text`` rows by ID, then by text byte length and checksum, nulls first."""

    def sort_key(row):
        doc_id, data = row[0], (row[1] or "").encode()
        return (
            doc_id is not None,
            doc_id,
            row[1] is not None,
            len(data),
            zlib.crc32(data),
            data,
        )

    return sorted(rows, key=sort_key)


def make_skewed_docs(hot_id):
    """Return equal-length documents, half of which share ``hot_id``."""
    return [(hot_id if i % 2 else i, f"text {i:04}") for i in range(2000)]


# Hot rows that fill a third of ``make_docs_with_duplicates``: all nulls, empty text and long text.
HOT_ROWS = [(None, None), (1000, ""), (1000, "again and " * 50)]


def make_docs_with_duplicates(hot_row):
    """Return documents where every third row is ``hot_row`` and the rest are distinct."""
    return [(i, f"text {i:04} " * 9) if i % 3 else hot_row for i in range(3000)]
