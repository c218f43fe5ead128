"""Groups of near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its distinct five-word shingles.  Documents whose sets
have a Jaccard similarity of at least the threshold are linked; a group is what
links connect.  The work goes in steps whose cost follows the corpus, not the
square of a group's size:

1. Every text becomes a set digest and a MinHash signature.  Equal sets fold
   into one class, so thousands of exact copies count as one text from here on.
2. Signatures are cut into bands; classes that share a band fall in one bucket.
3. Every class of a bucket is compared with the bucket's hub, its least id.
   Most of a large group of near copies is settled here, in linear work.
4. What the hubs have not joined is compared within its bucket, in blocks of
   bounded size.  Signatures alone tell which classes may have a partner in a
   block; only these bring their shingle sets.  Pairs that are connected already
   are skipped, and only links that connect something new leave the task.
5. Each comparison reads signatures batch by batch and stops once the
   posterior probability of the threshold similarity falls under ``MISS``
   (BayesLSH; Satuluri and Parthasarathy, 2012).  Survivors are confirmed on
   their full shingle sets, so no reported link rests on an estimate.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.llm.tables import Steps, unused_name
from jobsmith.llm.words import hash_words, in_slices, mix, shingle_hashes
from jobsmith.operators.graph import connected_components

WORDS_PER_SHINGLE = 5
#: Bands of so many hashes; a pair of similarity 0.8 shares no band once in 20,000 cases, one of 0.85 once in 2 million.
BANDS, BAND_ROWS = 25, 5
#: Hashes of a signature, compared in batches of ``BATCH``.
HASHES, BATCH = 250, 25
#: Posterior probability of a true link at which a comparison is given up.
MISS = 1e-5
#: Classes of one bucket that a task compares at once, and about the most bytes of their shingle sets.
BLOCK, BLOCK_BYTES = 500, 16 << 20

#: What names a block: the bucket's band and value, and the numbers of the blocks compared.
_PLACE = ("band", "value", "left", "right")
_SIGNED = "struct<n_shingles:int,set_a:bigint,set_b:bigint,signature:binary,bands:array<bigint>>"


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(8)) | np.uint64(1)


def _signatures(shingles: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """MinHash signatures (texts x HASHES) of texts that have at least one shingle each."""
    out = np.empty((len(limits) - 1, HASHES), dtype=np.uint32)
    low = 0
    while low < len(out):  # some 32,000 shingles at a time stay inside the cache
        high = max(low + 1, int(np.searchsorted(limits, limits[low] + 32_768, "right")) - 1)
        part, starts = shingles[limits[low] : limits[high]], limits[low:high] - limits[low]
        for k, a in enumerate(_multipliers()):
            out[low:high, k] = np.minimum.reduceat((part * a) >> np.uint64(32), starts)
        low = high
    return out


def _sign(texts: pa.Array) -> pa.Array:
    shingles, limits = shingle_hashes(*hash_words(texts), WORDS_PER_SHINGLE)
    sizes, digests = np.zeros(len(texts), np.int32), np.zeros((len(texts), 2), np.uint64)
    for i in np.flatnonzero(np.diff(limits)):
        members = np.unique(shingles[limits[i] : limits[i + 1]])
        sizes[i] = len(members)
        digests[i] = mix(members).sum(), mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum()
    full = np.flatnonzero(sizes)
    signatures = np.zeros((len(texts), HASHES), np.uint32)
    bands = np.zeros((len(texts), BANDS), np.uint64)
    if len(full):
        signatures[full] = _signatures(shingles, np.append(limits[full], limits[-1]))
        for k in range(BANDS * BAND_ROWS):
            bands[:, k // BAND_ROWS] = mix(bands[:, k // BAND_ROWS] + signatures[:, k])
    low_bits = signatures.astype("<u2").tobytes()
    width = 2 * HASHES
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes),
            pa.array(digests[:, 0].view(np.int64)),
            pa.array(digests[:, 1].view(np.int64)),
            pa.array([low_bits[i * width : (i + 1) * width] for i in range(len(texts))], pa.binary()),
            pa.ListArray.from_arrays(
                pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.view(np.int64).ravel())
            ),
        ],
        ["n_shingles", "set_a", "set_b", "signature", "bands"],
    )


def _shingle_set(texts: pa.Array) -> pa.Array:
    shingles, limits = shingle_hashes(*hash_words(texts), WORDS_PER_SHINGLE)
    sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(limits[:-1], limits[1:])]
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))


@lru_cache(maxsize=8)
def least_matches(similarity: float) -> np.ndarray:
    """For each batch, the fewest matching hashes so far with which a pair may still reach ``similarity``.

    With a uniform prior the similarity given m matches of n is Beta(m + 1, n - m + 1).
    """
    grid = (np.arange(4000) + 0.5) / 4000
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= similarity].sum() >= MISS * density.sum():
                least.append(m)
                break
    return np.array(least)


def _survivors(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Positions of the pairs (a, b) that no batch of hashes has ruled out."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for step, least in enumerate(least_matches(similarity)):
        part = signatures[:, step * BATCH : (step + 1) * BATCH]
        matches = matches + (part[a[alive]] == part[b[alive]]).sum(axis=1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    return alive


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, HASHES)


def _probable(similarity: float):
    @F.arrow_udf("boolean")
    def probable(left: pa.Array, right: pa.Array) -> pa.Array:
        n = len(left)
        alive = np.zeros(n, dtype=bool)
        both = np.concatenate([_matrix(left), _matrix(right)])
        alive[_survivors(both, np.arange(n), np.arange(n) + n, similarity)] = True
        return pa.array(alive)

    return probable


class _Block:
    """Classes of one block of a bucket, or of two blocks of it, whose pairs are compared by signature.

    A pair shows up in each bucket it shares; only the first shared band compares it.
    """

    def __init__(self, key: tuple, members: pa.Table, percent: int):
        self.band, _, self.one, self.other = (part.as_py() for part in key)
        self.ids, groups, self.block, self.size = (members[k].to_numpy() for k in ("id", "joined", "block", "n_shingles"))
        self.groups, self.signatures = groups.copy(), _matrix(members["signature"])
        self.bands = members["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        self.percent = percent

    def partners(self, i: int) -> np.ndarray:
        """Places of the classes that are not yet joined with the one at ``i`` and may be linked with it."""
        size = self.size
        may = (self.groups != self.groups[i]) & (100 * np.minimum(size, size[i]) >= self.percent * np.maximum(size, size[i]))
        may &= (self.ids > self.ids[i]) if self.one == self.other else (self.block == self.other) & (self.block[i] == self.one)
        far = np.flatnonzero(may)
        far = far[(self.bands[far] == self.bands[i]).argmax(axis=1) == self.band]
        return far[_survivors(self.signatures, np.full(len(far), i), far, self.percent / 100)]


def _paired_in_block(percent: int):
    """The classes of a block that may have a link in it."""

    def paired(key: tuple, members: pa.Table) -> pa.Table:
        block = _Block(key, members, percent)
        some = np.zeros(len(members), bool)
        for i in range(len(some)):
            far = block.partners(i)
            some[far] = True
            some[i] |= len(far) > 0
        return members.select([*_PLACE, "id", "joined", "block"]).filter(pa.array(some))

    return paired


def _links_of_block(percent: int):
    """Links that join the classes of a block, confirmed on their shingle sets."""

    def links(key: tuple, members: pa.Table) -> pa.Table:
        block = _Block(key, members, percent)
        ids, groups, size = block.ids, block.groups, block.size
        sets = [s.values.to_numpy() for s in members["set"]]
        found = []
        for i in range(len(ids)):
            for j in block.partners(i):
                if groups[i] == groups[j]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (size[i] + size[j] - common):
                    found.append((ids[i], ids[j]))
                    groups[groups == groups[j]] = groups[i]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return links


def _sets_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, set): the full shingle sets of the given ids."""
    wanted = texts.join(ids.select("id").distinct(), "id", "left_semi")
    return wanted.select("id", F.arrow_udf(in_slices(_shingle_set), "array<bigint>")("text").alias("set")).distinct()


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have ``100 * intersection >= percent * union``."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.filter(100 * common >= percent * union).select("a", "b").distinct()


def _groups(texts: DataFrame, percent: int) -> DataFrame:
    """(id, n_shingles, component_id, kept) for texts (id, text) in which no id stands for different texts."""
    keep = Steps(texts, "near_duplicates")
    signed = keep(texts.select("id", F.arrow_udf(in_slices(_sign), _SIGNED)("text").alias("s")).select("id", "s.*"))
    classes = keep(
        signed.filter("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(
            F.min("id").alias("class_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
            F.first("bands").alias("bands"),
        )
    )
    linkable = classes.filter("class_id is not null").withColumnRenamed("class_id", "id")
    banded = linkable.select("id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("id").alias("hub"), F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    shared = buckets.filter("n > 1")
    members = keep(banded.join(shared, ["band", "value"]))

    signatures, signed_bands = linkable.select("id", "signature"), linkable.select("id", "n_shingles", "signature", "bands")
    spokes = members.filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    probable = (
        spokes.join(signatures.toDF("a", "left"), "a")
        .join(signatures.toDF("b", "right"), "b")
        .filter(_probable(percent / 100)("left", "right"))
        .select("a", "b")
    )
    by_hub = keep(_confirm(keep(probable), texts, percent))

    # Classes that one hub has joined need no comparison with each other, nor any with the hub.
    joined = by_hub.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("joined"))
    others = members.filter("id <> hub").join(joined, "id", "left").withColumn("joined", F.coalesce("joined", "id"))
    apart = others.groupBy("band", "value").agg(F.min("joined").alias("least"), F.max("joined").alias("most"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, 8 * F.col("shingles") / BLOCK_BYTES)).cast("int")
    dealt = (
        others.join(apart.filter("least <> most"), ["band", "value"], "left_semi")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .select(*_PLACE, "id", "joined", "block")
    )
    # Each block reaches Python alone, so a task holds one at a time.
    paired = keep(
        dealt.join(signed_bands, "id")
        .groupBy(*_PLACE)
        .applyInArrow(_paired_in_block(percent), "band int, value long, left int, right int, id long, joined long, block int")
    )
    between = (
        paired.join(signed_bands, "id")
        .join(_sets_of(paired, texts), "id")
        .groupBy(*_PLACE)
        .applyInArrow(_links_of_block(percent), "a long, b long")
    )

    links = keep(by_hub.unionByName(between))
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = connected_components(texts.sparkSession, ends, links)
    groups = classes.select("set_a", "set_b", F.col("class_id").alias("id")).join(labels, "id", "left").select(
        "set_a", "set_b", F.coalesce("label", "id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        signed.select("id", "n_shingles", "set_a", "set_b")
        .join(groups, ["set_a", "set_b"], "left")
        .select(
            "id",
            F.col("n_shingles").cast("long").alias("n_shingles"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def _groups_of_rows(docs: DataFrame, percent: int, key: str, text: str) -> tuple[Column, DataFrame]:
    """What tells the rows of ``docs`` apart, and (row, id, n_shingles, component_id, kept) for each.

    That is the key, or the key with the text where different texts share a key.
    """
    id_, hashed = F.col(key).cast("long"), F.xxhash64(key, text)
    texts = docs.select(id_.alias("id"), F.col(text).alias("text"))
    by_key = docs.filter(id_.isNotNull()).groupBy(id_.alias("id")).agg(F.min(hashed).alias("least"), F.max(hashed).alias("most"))
    if by_key.filter("least <> most").isEmpty():
        return id_, _groups(texts, percent).withColumn("row", F.col("id"))
    row = F.when(id_.isNotNull(), hashed)
    keep = Steps(docs, "near_duplicates")
    groups = keep(_groups(docs.select(row.alias("id"), F.col(text).alias("text")), percent).withColumnRenamed("id", "row"))
    ids = docs.filter(id_.isNotNull()).select(row.alias("row"), id_.alias("id")).distinct()
    named = keep(groups.join(ids, "row", "left"))
    heads = named.filter("row is not null").groupBy("component_id").agg(F.min(F.struct("id", "row")).alias("head"))
    return row, named.join(heads, "component_id", "left").select(
        "row", "id", "n_shingles", F.col("head.id").alias("component_id"), F.col("row").eqNullSafe(F.col("head.row")).alias("kept")
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` reduced to (key, n_shingles, component_id, kept), one row per row of ``docs``.

    ``component_id`` is the least key reachable over links of at least
    ``percent`` percent similarity; ``kept`` marks the document that bears it.
    Words are split at white space and A-Z is read as a-z.  A text without
    words, or null, has no shingles and is linked with nothing; one of fewer
    than five words has its whole sequence as its only shingle.  Rows that
    repeat a key are each grouped by their own text.  A row without a key joins
    the group of its text; where no row of that text has a key, component_id is
    null and the row is kept.
    """
    _, groups = _groups_of_rows(docs, percent, key, text)
    return groups.select(F.col("id").alias(key), "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, in its own columns.

    Of rows that repeat both key and text a single one stays; different texts
    under one key are judged each by itself.  Rows without a key all stay.
    """
    row, groups = _groups_of_rows(docs, percent, key, text)
    name = unused_name(docs, "row")
    groups = Steps(docs, "near_duplicates")(groups.filter("row is not null").select(F.col("row").alias(name), "kept"))
    dropped = groups.filter("not kept").select(name).distinct()
    repeated = groups.filter("kept").groupBy(name).count().filter("count > 1").select(name)
    # Whole texts move once, by the same plan at every size.
    kept = docs.withColumn(name, row).join(dropped.hint("merge"), name, "left_anti")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    single = kept.join(repeated, name, "left_anti").select(docs.columns)
    return single.unionByName(kept.join(repeated, name, "left_semi").dropDuplicates([name]).select(docs.columns))
