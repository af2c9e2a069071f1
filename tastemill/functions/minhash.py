"""MinHash signatures and LSH banding (Broder, 1997; Indyk and Motwani, 1998)."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod

from tastemill.functions.kernels.sets import band_hashes, min_hashes

# Largest modulus for which a * x + b fits in 64 bits once a, x and b are reduced by it.
LARGEST_MODULUS = math.isqrt(2**63 - 1)


@dataclass(frozen=True)
class HashFamily:
    """Hash functions ``((a * x + b) mod modulus) + offset``, one per ``(a, b)`` coefficient pair.

    The arithmetic is exact for every 64-bit id and for coefficients of any size.
    """

    coefficients: tuple[tuple[int, int], ...]
    modulus: int
    offset: int = 0

    def __post_init__(self) -> None:
        if not self.coefficients:
            raise ValueError("a hash family needs at least one pair of coefficients")
        if not 0 < self.modulus <= LARGEST_MODULUS:
            raise ValueError(
                f"modulus must be from 1 to {LARGEST_MODULUS}, not {self.modulus}"
            )

    def __len__(self) -> int:
        return len(self.coefficients)

    def signature(self, ids: str) -> Column:
        """Compute the MinHash signature of a non-empty array of ids."""
        signature_fn = self.signer()
        return arrow_udf(lambda baskets: signature_fn(baskets), "array<long>")(ids)

    def signer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that computes signatures for an Arrow batch of baskets."""
        reduced = np.array(
            [(a % self.modulus, b % self.modulus) for a, b in self.coefficients]
        )
        return partial(
            min_hashes, coefficients=reduced, modulus=self.modulus, offset=self.offset
        )

    def residue(self, id_col: str) -> Column:
        """Reduce an id modulo ``modulus`` so that ``group_signature`` cannot overflow."""
        return pmod(col(id_col).cast("long"), lit(self.modulus))

    def group_signature(self, residue: str) -> Column:
        """Aggregate a group's residues into its MinHash signature without collecting them."""
        m = self.modulus
        min_exprs = (
            f"min(({a % m} * {residue} + {b % m}) % {m}) + {self.offset}"
            for a, b in self.coefficients
        )
        return expr(f"array({', '.join(min_exprs)})")


@dataclass(frozen=True)
class Banding:
    """LSH scheme that splits a hash family's signatures into ``bands`` contiguous slices."""

    family: HashFamily
    bands: int

    def __post_init__(self) -> None:
        if self.bands < 1 or len(self.family) % self.bands:
            raise ValueError(
                f"{len(self.family)} hashes do not divide into {self.bands} bands"
            )

    @property
    def width(self) -> int:
        """The number of hash values per band."""
        return len(self.family) // self.bands

    def buckets(self, signature: str) -> Column:
        """Build one bucket key per band by joining the band's values with commas."""
        keys = (
            f"array_join(cast(slice({signature}, {start}, {self.width}) AS array<string>), ',')"
            for start in range(1, len(self.family) + 1, self.width)
        )
        return expr(f"array({', '.join(keys)})")

    def hashed_buckets(self, ids: str) -> Column:
        """Compute one bucket hash per band directly from the ids. Rare collisions are possible."""
        signature_fn = self.family.signer()
        bands = self.bands
        return arrow_udf(
            lambda baskets: band_hashes(signature_fn(baskets), bands), "array<long>"
        )(ids)


def wide_family(n_hashes: int = 50) -> HashFamily:
    """Build the hash family ``950706376^i * (x + 1000003 i) mod (2^31 - 1)`` for i = 1..n_hashes.

    The hashes are nearly independent and rarely collide, so buckets stay small on large datasets.
    """
    multiplier = 950706376
    shift = 1000003
    modulus = 2147483647
    powers = {i: pow(multiplier, i, modulus) for i in range(1, n_hashes + 1)}
    return HashFamily(tuple((a, a * shift * i) for i, a in powers.items()), modulus)


# Default hash family: ((3x + 11i) mod 100) + 1 for i = 1..50, split into ten bands of five.
COMPACT_FAMILY = HashFamily(
    tuple((3, 11 * i) for i in range(1, 51)), modulus=100, offset=1
)
DEFAULT_BANDING = Banding(COMPACT_FAMILY, bands=10)
WIDE_BANDING = Banding(wide_family(50), bands=10)
