"""Sliding-window SimHash and Hamming distance search, implemented with built-in Spark functions."""

from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKS = 4
_BLOCK_BITS = 64 // _BLOCKS


def window_fingerprints(
    df: DataFrame, window_sizes: Sequence[int], stride: int
) -> DataFrame:
    """Explode each row into one row per sliding window over its `words` array, with the window's `fingerprint`.

    Windows `start` every `stride` words, and `level` is the index into `window_sizes`, which must be odd and
    ascending. The fingerprint is a SimHash (Charikar, 2002): each bit is the majority vote of that bit across the
    word hashes. Windows that extend past the end of the array are padded.
    """
    hashes = F.transform(F.coalesce("words", F.array()), lambda word: F.xxhash64(word))
    hashed = df.withColumn(
        "hashes",
        F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), window_sizes[-1])),
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - window_sizes[0], F.lit(0)), F.lit(stride)
    )
    windows = hashed.withColumn("start", F.explode(starts))
    passthrough_columns = [*df.columns, "start"]
    counter = _BitCounter(
        windows.select(
            *passthrough_columns,
            F.slice("hashes", F.col("start") + 1, window_sizes[-1]).alias("window"),
        )
    )
    for level, (prev_size, size) in enumerate(zip([0, *window_sizes], window_sizes)):
        counter.add([f"coalesce(window[{n}], 0L)" for n in range(prev_size, size)])
        counter.keep(f"level_{level}", at_least=size // 2 + 1)
    fingerprints = F.array(*(f"level_{level}" for level in range(len(window_sizes))))
    return counter.rows.select(
        *passthrough_columns, F.posexplode(fingerprints).alias("level", "fingerprint")
    )


class _BitCounter:
    """Counts set bits in all 64 positions in parallel using carry-save adders. Plane `n` holds bit `n` of each count.

    This takes five operations per word, compared with two hundred for a separate counter per bit.
    """

    def __init__(self, df: DataFrame):
        self.rows = df
        self._carried = df.columns
        self._planes: list[list[str]] = [[]]
        self._names = (f"bits_{n}" for n in count())

    def add(self, exprs: Sequence[str]) -> None:
        self._project([[*self._planes[0], *exprs], *self._planes[1:]])
        while any(len(plane) > 1 for plane in self._planes):
            next_planes, carries_resolved = [
                [] for _ in range(len(self._planes) + 1)
            ], True
            for bit, plane in enumerate(self._planes):
                triples_end = len(plane) // 3 * 3
                for a, b, c in zip(
                    plane[0:triples_end:3],
                    plane[1:triples_end:3],
                    plane[2:triples_end:3],
                ):
                    next_planes[bit].append(f"({a} ^ {b}) ^ {c}")
                    next_planes[bit + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
                # Use a half adder only when no carries are pending from lower planes.
                if carries_resolved and len(plane) == 2:
                    next_planes[bit].append(" ^ ".join(plane))
                    next_planes[bit + 1].append(" & ".join(plane))
                else:
                    next_planes[bit] += plane[triples_end:]
                carries_resolved = carries_resolved and len(plane) < 2
            self._project([plane for plane in next_planes if plane])

    def keep(self, name: str, at_least: int) -> None:
        """Add a bitmask column with a bit set wherever the running count is >= `at_least`."""
        mask_expr = None
        for bit, (plane,) in enumerate(self._planes):
            if mask_expr:
                mask_expr = (
                    f"{plane} {'&' if at_least >> bit & 1 else '|'} ({mask_expr})"
                )
            elif at_least >> bit & 1:
                mask_expr = plane
        # explode() starts a new method in Spark's generated code. The JVM does not JIT-compile very long methods.
        self.rows = self.rows.withColumn(name, F.expr(f"explode(array({mask_expr}))"))
        self._carried = [*self._carried, name]

    def _project(self, planes: list[list[str]]) -> None:
        """Project each expression to its own column so it is evaluated once, however often it is referenced."""
        self._planes = [[next(self._names) for _ in plane] for plane in planes]
        named_exprs = zip(sum(planes, []), sum(self._planes, []))
        self.rows = self.rows.selectExpr(
            *self._carried, *(f"{expr} AS {name}" for expr, name in named_exprs)
        )


def block_keys(level: Column, fingerprint: Column) -> Column:
    """Return an array of join keys for a fingerprint, one per block of bits."""
    blocks = (
        F.shiftright(fingerprint, n * _BLOCK_BITS).bitwiseAND(2**_BLOCK_BITS - 1)
        for n in range(_BLOCKS)
    )
    return F.array(
        *(
            F.shiftleft(level * _BLOCKS + n, _BLOCK_BITS).bitwiseOR(bits)
            for n, bits in enumerate(blocks)
        )
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks to apply to `block_keys` to find every fingerprint within Hamming distance `radius`.

    Two such fingerprints differ by at most `radius // _BLOCKS` bits in at least one block (Norouzi et al., 2012).
    """
    flips = (
        bits
        for n in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n)
    )
    return [sum(1 << bit for bit in bits) for bits in flips]


def index_size(n_fingerprints: int, radius: int, compact: bool = False) -> int:
    return n_fingerprints * _BLOCKS * (1 if compact else len(block_flip_masks(radius)))


def join_within_radius(
    probes: DataFrame, targets: DataFrame, radius: int, compact: bool = False
) -> DataFrame:
    """Join rows with the same `level` and `fingerprint`s within Hamming distance `radius`. Pairs may be duplicated.

    The index of `targets` is broadcast, so the caller must bound its `index_size`. By default, each block is indexed
    under all `block_flip_masks`. With `compact`, the masks are applied to the probes instead, which gives the same
    matches with a smaller index but more lookups.
    """
    index = (
        _explode_block_keys(targets, 0 if compact else radius)
        .drop("level")
        .withColumnRenamed("fingerprint", "target")
    )
    candidates = _explode_block_keys(probes, radius if compact else 0).join(
        F.broadcast(index), "key"
    )
    return candidates.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("target"))) <= radius
    ).drop("key", "target")


def _explode_block_keys(df: DataFrame, radius: int) -> DataFrame:
    """Explode each row into one row per join `key`: each block key XORed with each of the `block_flip_masks`."""
    keyed = df.withColumn(
        "key", F.explode(block_keys(F.col("level"), F.col("fingerprint")))
    )
    if radius < _BLOCKS:
        return keyed
    with_masks = keyed.withColumn("error", F.explode(F.lit(block_flip_masks(radius))))
    return with_masks.withColumn("key", F.col("key").bitwiseXOR(F.col("error"))).drop(
        "error"
    )
