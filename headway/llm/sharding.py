"""Even shards that keep linked documents together, by balanced label propagation.

Documents of one group (equal texts, or any other key) are neighbours. Each starts in the shard that its row
number hashes to. In every round, documents move to the shard that holds most of their neighbours,
as far as that shard's quota has room; a full shard is passed over for the next best. Moves
only ever go where more neighbours are, so the rounds end.

Neighbours in the same shard are alike, so the state is a table of cells: group, shard and how many of the
group's documents are there. A round joins the cells with their groups' best shards and moves
whole cells or parts of them, so its cost depends on the number of groups, not on their sizes.
In the end the documents take the places of their groups' cells, and those without neighbours fill the
shards up, so that the shards' numbers of documents are at most one apart. Only what exceeds a quota
by then is parted from its neighbours.

Null texts count as empty ones. Repeated rows are documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.session import discard, materialize
from headway.sources.tables import table_path

SHARDS = 24
# Rounds end when twice in a row at most one in so many grouped documents moved.
SETTLED = 1000
# Rows of one group are numbered in parts, at least so many and of about so many rows.
PARTS, PART_ROWS = 64, 1_000_000


def chance(*columns: Column | str) -> Column:
    """An evenly spread number in [0, 1) that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def earlier(size: str, within: list[str], order: list[str]) -> Column:
    """The sum of ``size`` over the rows before this one, among those with equal ``within``."""
    return F.coalesce(F.sum(size).over(
        Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def places_before(df: DataFrame, within: list[str], size: str, order: list[str], part: Column) -> DataFrame:
    """``df`` with ``before``, the sum of ``size`` over the earlier rows with equal ``within``.

    Rows are ordered by ``part``, then by ``order``. Parts are summed each by itself, so no task needs all rows of one ``within``.
    """
    split = df.withColumn("_part", part)
    sums = split.groupBy(*within, "_part").agg(F.sum(size).alias("_sum")).withColumn("_start", earlier("_sum", within, ["_part"]))
    return (split.withColumn("before", earlier(size, [*within, "_part"], order)).join(sums.drop("_sum"), [*within, "_part"])
            .withColumn("before", F.col("before") + F.col("_start")).drop("_part", "_start"))


def loads(cells: DataFrame, shards: int, column: str = "shard") -> list[int]:
    """How many documents each shard has."""
    found = dict(cells.groupBy(column).agg(F.sum("n")).collect())
    return [found.get(s, 0) for s in range(shards)]


def per_shard(values: list[float], shard: str) -> Column:
    """The value of a row's shard."""
    return F.array(*(F.lit(float(v)) for v in values))[F.col(shard)]


def propagated(cells: DataFrame, quotas: list[int]) -> DataFrame:
    """The cells (``group``, ``shard``, ``n``) after documents have moved towards their neighbours as far as ``quotas`` allow."""
    total, turn, quiet, crowded = sum(loads(cells, len(quotas))), 0, 0, [False] * len(quotas)
    while quiet < 2:
        # A shard that more wished for than it had room for is passed over once, so that the others find the next best.
        room = [0 if full else max(0, quota - load)
                for full, quota, load in zip(crowded, quotas, loads(cells, len(quotas)), strict=True)]
        rated = cells.withColumn("rating", F.struct("n", chance("group", "shard").alias("tie"), "shard"))
        best = rated.where(per_shard(room, "shard") > 0).groupBy("group").agg(F.max("rating").alias("best"))
        wishes = materialize(rated.join(best, "group").where("best > rating").select("group", "shard", "n", F.col("best.shard").alias("to")),
                             "shard-wishes")
        wanted = loads(wishes, len(quotas), "to")
        crowded = [w > r for r, w in zip(room, wanted, strict=True)]
        moved = sum(min(r, w) for r, w in zip(room, wanted, strict=True))
        quiet = quiet + 1 if moved * SETTLED <= total else 0
        if not moved:
            discard(wishes)
            continue
        # A shard admits an equal share of every wish; single documents are admitted by chance.
        share = [min(1.0, r / w) if w else 0.0 for r, w in zip(room, wanted, strict=True)]
        moves = wishes.withColumn("moving", F.floor(F.col("n") * per_shard(share, "to") + chance("group", "shard", F.lit(turn))))
        changes = moves.select("group", F.inline(F.array(
            F.struct("shard", (-F.col("moving")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("moving").alias("n")))))
        after = materialize(cells.unionByName(changes).groupBy("group", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "shard-cells")
        discard(wishes, cells)
        cells, turn = after, turn + 1
    return cells


def balanced_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, its place there from 0. Column ``row`` numbers the rows, rows of equal ``group`` are neighbours.

    The shards' numbers of rows are at most one apart. Columns of ``rows`` called ``shard`` or ``slot`` are dropped.
    """
    others = [c for c in rows.columns if c not in ("row", "group", "shard", "slot")]
    rows = rows.select("row", "group", F.struct(*others).alias("others") if others else F.lit(None).alias("others"))
    count = rows.count()
    quotas = [count // shards + (s < count % shards) for s in range(shards)]
    parts = PARTS + count // PART_ROWS
    begun = rows.groupBy("group", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    linked = begun.groupBy("group").agg(F.sum("n").alias("all")).where("all > 1").select("group")
    cells = propagated(materialize(begun.join(linked, "group"), "shard-cells"), quotas)
    taken = [min(quota, load) for quota, load in zip(quotas, loads(cells, shards), strict=True)]
    # Each cell gets a run of slots in its shard, and a run of its group's rows.
    slots = places_before(cells, ["shard"], "n", ["group"], F.pmod(F.xxhash64("group"), F.lit(parts)))
    runs = (slots.withColumn("first", earlier("n", ["group"], ["shard"])).groupBy("group")
            .agg(F.sort_array(F.collect_list(F.struct("first", "shard", F.col("before").alias("slot")))).alias("runs")))
    part = F.pmod(F.xxhash64("row"), F.lit(parts))
    sections = (rows.groupBy("group", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
                .withColumn("start", earlier("n", ["group"], ["part"])).join(runs, "group").drop("n"))
    numbered = rows.withColumn("part", part).withColumn(
        "at", F.row_number().over(Window.partitionBy("group", "part").orderBy("row")) - 1)
    placed = (numbered.join(sections, ["group", "part"], "left").withColumn("at", F.col("at") + F.col("start"))
              .withColumn("run", F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("at")), -1))
              .withColumn("slot", F.col("run.slot") + F.col("at") - F.col("run.first")).withColumn("shard", F.col("run.shard"))
              .select(*rows.columns, "shard", "slot", (F.col("slot") < per_shard(quotas, "shard")).alias("fits")))
    placed = materialize(placed, "placed-rows")
    # The others fill the shards up, one shard after the other; rows of one group stay together.
    ends, end = [], 0
    for quota, used in zip(quotas, taken, strict=True):
        end += quota - used
        ends.append(end)
    free = places_before(placed.where("fits IS NOT TRUE").drop("shard", "slot").withColumn("n", F.lit(1)), [], "n", ["group", "row"],
                         F.pmod(F.xxhash64("group"), F.lit(parts)))
    filled = (free.withColumn("shard", F.size(F.filter(F.array(*map(F.lit, ends)), lambda e: e <= F.col("before"))))
              .withColumn("slot", (F.col("before") - per_shard([0, *ends], "shard") + per_shard(taken, "shard")).cast("long")))
    whole = placed.where("fits").select(*rows.columns, "shard", "slot").unionByName(filled.select(*rows.columns, "shard", "slot"))
    return whole.select("row", "group", *(F.col("others")[c].alias(c) for c in others), "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document; documents with equal texts are neighbours, and shards have equally many documents."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(spark.read.parquet(table_path(root, "documents")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("group")), "documents-to-shard")
    return balanced_shards(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
