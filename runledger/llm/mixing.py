"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree, in DataFrame operations only.

Each source is read as a stream: its documents in a random order, a new one for every epoch, up to its target.
The stream is cut into blocks of equally many words, and their number is the source's quota. The root of the
tree holds all quotas and all output shards. Every node gives half its shards their share of its blocks, with
the counts per source drawn as from an urn without replacement, and the other half the rest. The leaves
thus hold disjoint blocks, exactly the quotas together, distributed as after a global shuffle of blocks,
although the tree only ever moved counts. Last, each shard shuffles its own documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.copies import number_duplicates
from runledger.llm.working_tables import materialize
from runledger.operators.joins import broadcast_if_small, lookup_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A source's permutation is sorted in lanes of about this many documents, so that a large source spreads out.
_LANE_DOCUMENTS = 2048
_LEVELS_PER_STAGE = 8


@dataclass(frozen=True)
class MixPlan:
    """A mix, worked out on sizes alone. A document is known by its ``doc_id`` and a hash of its ``content``.

    ``documents`` has the ``size`` of each ``copy`` of one in the input, ``sources`` each source's ``source_size``
    and ``target``, and ``draws`` one row per use of a copy, with its ``epoch``, its ``shard`` and the ``rank`` by
    which it is ordered there.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame

    def arrange(self, docs: DataFrame) -> DataFrame:
        """The planned ``docs`` with their own columns, as often as they are drawn, shard by shard in shuffled order."""
        document = F.struct("doc_id", "content").alias("document")
        rows = docs.select(
            F.struct("*").alias("row"),
            F.struct("doc_id", _content_hash()).alias("document"),
        )
        repeated = broadcast_if_small(
            self.documents.filter(F.col("copy") == 1).select(document)
        )
        once_each = rows.join(repeated, "document", "left_semi").dropDuplicates(
            ["document"]
        )
        distinct = rows.join(repeated, "document", "left_anti").unionByName(once_each)
        drawn = lookup_join(
            self.draws.select(document, "shard", "rank"),
            distinct,
            ["document"],
            "inner",
        )
        return (
            drawn.repartition("shard")
            .sortWithinPartitions("shard", "rank")
            .select("row.*")
        )

    def report(self) -> DataFrame:
        """Per input row: ``doc_id``, ``size``, ``source_size``, ``target`` and the words ``taken``, repeats counted."""
        document = F.struct("doc_id", "content", "copy").alias("document")
        uses = self.draws.groupBy(document).agg(F.count("*").alias("uses"))
        rows = lookup_join(
            self.documents.select("*", document).join(uses, "document", "left"),
            self.sources,
            ["source_key"],
        )
        taken = F.col("size") * F.coalesce("uses", F.lit(0))
        return rows.select(
            "doc_id", "size", "source_size", "target", taken.alias("taken"), "source"
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for every ``source``: the values of ``cycle`` in turn, by code point and with null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[place % len(cycle)])
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2**12,
    shard_words: int = 2**20,
    seed: int = 0,
) -> MixPlan:
    """Share ``budget`` times the corpus's words among its sources by their ``weight``, and draw the documents.

    No source gives more than ``max_epochs`` times its size; the excess is shared again among the others. The words
    taken from a source miss its target by at most half a document. The same input gives the same mix, however it is
    partitioned. Sources are expected in thousands at most, as each tree node lists them.

    A null or empty text has size 0, and a long one is never cut. A null source is a source like any other, and
    one without a positive weight gives nothing. Null ids are allowed. Each copy of a repeated row counts and is drawn
    on its own. Other columns only tell rows apart, and an empty table gives an empty mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sized = docs.select(
        "doc_id",
        _content_hash(),
        F.xxhash64("source").alias("source_key"),
        "source",
        size.alias("size"),
    )
    documents = materialize(number_duplicates(sized), "mix-documents")
    sources = materialize(
        _compute_source_targets(documents, weights, budget, max_epochs), "mix-sources"
    )
    quotas = sources.filter(F.col("target") > 0).select(
        "source_key", (F.floor(F.col("target") / block_words) + 1).alias("blocks")
    )
    streams = _build_source_streams(documents, sources, seed).withColumn(
        "block", F.expr(f"offset div {block_words:d}")
    )
    draws = streams.join(
        split_quotas(quotas, max(shard_words // block_words, 1), seed),
        ["source_key", "block"],
    )
    rank = F.xxhash64("shard", "doc_id", "content", "copy", "epoch", F.lit(seed)).alias(
        "rank"
    )
    return MixPlan(
        documents.drop("source"),
        sources,
        draws.select("doc_id", "content", "copy", "epoch", "shard", rank),
    )


def split_quotas(quotas: DataFrame, shard_blocks: int, seed: int = 0) -> DataFrame:
    """Deal each ``source_key``'s number of ``blocks`` to shards of equal size: ``(source_key, block, shard)``."""
    shards = -(-(quotas.agg(F.sum("blocks")).first()[0] or 1) // shard_blocks)
    quota = F.struct(
        "source_key",
        F.lit(0).cast("long").alias("first"),
        F.col("blocks").cast("long").alias("blocks"),
    )
    nodes = quotas.agg(F.sort_array(F.collect_list(quota)).alias("quotas"))
    nodes = nodes.withColumns({"shard": F.lit(0), "shards": F.lit(shards)})
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    blocks = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    return nodes.select("shard", F.inline("quotas")).select(
        "source_key", F.explode(blocks).alias("block"), "shard"
    )


def sample_hypergeometric(
    population: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """How many marked items are among ``draws`` taken from a population without replacement.

    Walks the probabilities by their ratios and picks by the Gumbel-max rule. Counts further than five square
    roots from the mean, less likely than 1e-21 together by Hoeffding's bound, are not visited.
    """
    most = F.least(marked, draws)
    mean = marked / F.greatest(population, F.lit(1)) * draws
    reach = 5 * F.sqrt(most)
    lowest = F.greatest(F.lit(0), marked + draws - population, F.floor(mean - reach))

    def state(log_weight: Column, best: Column, choice: Column) -> Column:
        return F.struct(
            log_weight.alias("log_weight"), best.alias("best"), choice.alias("choice")
        )

    def visit(so_far: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / 2.0**52
        key = so_far.log_weight - F.ln(-F.ln(uniform))
        ratio = (
            (marked - count)
            / (count + 1)
            * (draws - count)
            / (population - marked - draws + count + 1)
        )
        choice = F.when(key > so_far.best, count).otherwise(so_far.choice)
        return state(
            so_far.log_weight + F.ln(ratio), F.greatest(key, so_far.best), choice
        )

    counts = F.sequence(lowest, F.least(most, F.ceil(mean + reach)))
    return F.aggregate(
        counts,
        state(F.lit(0.0), F.lit(float("-inf")), lowest),
        visit,
        lambda last: last.choice,
    )


def _content_hash() -> Column:
    """A hash of the whole row. Columns other than the text go in as a string, because maps cannot be hashed."""
    others = F.struct("*").dropFields("text").cast("string")
    return F.xxhash64(others, F.isnull("source"), F.isnull("text"), "text").alias(
        "content"
    )


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """One row per source. Whichever sources are full, the rest share what is left; the true level is the highest."""
    sizes = documents.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / _LANE_DOCUMENTS).alias("lanes"),
    )
    given = weights.groupBy(F.xxhash64("source").alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    filling = Window.orderBy(F.try_divide(limit, weight), "source_key")
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    full = F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - limit
    open_weight = F.sum(weight).over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.join(given, "source_key", "left")
        .withColumn(
            "level",
            F.try_divide(
                budget * F.sum("source_size").over(everything) - full, open_weight
            ),
        )
        .withColumn("target", F.least(limit, F.max("level").over(everything) * weight))
        .drop("level")
    )


def _build_source_streams(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """The uses of documents whose middle lies within their source's target, each with its ``offset`` in words."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    uses = (
        lookup_join(
            documents.drop("source"),
            sources.filter(F.col("target") > 0),
            ["source_key"],
            "inner",
        )
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "order", F.xxhash64("doc_id", "content", "copy", "epoch", F.lit(seed))
        )
        .withColumn("lane", F.pmod("order", "lanes"))
    )
    lane = ["source_key", "epoch", "lane"]

    def words_before(order: Window) -> Column:
        return F.sum("size").over(
            order.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    lanes = uses.groupBy(lane).agg(F.sum("size").alias("size"))
    starts = lanes.select(
        *lane,
        words_before(Window.partitionBy("source_key").orderBy(lane)).alias("start"),
    )
    return (
        uses.join(starts, lane)
        .withColumn(
            "offset",
            F.col("start")
            + words_before(Window.partitionBy(lane).orderBy("order", "doc_id")),
        )
        .filter(F.col("offset") + F.col("size") / 2 <= F.col("target"))
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split every node of several shards in two. The left takes the first blocks of each source's range."""

    def urn(population: Column, draws: Column, taken: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("draws"), taken.alias("taken")
        )

    def draw(rest: Column, quota: Column) -> Column:
        def after(drawn: Column) -> Column:
            return urn(
                rest.population - quota.blocks,
                rest.draws - drawn,
                F.array_append(rest.taken, drawn),
            )

        node_seed = F.xxhash64("shard", "shards", quota.source_key, F.lit(seed))
        # Passing the draw through an array of one evaluates it once for both its uses.
        return F.transform(
            F.array(
                sample_hypergeometric(
                    rest.population, quota.blocks, rest.draws, node_seed
                )
            ),
            after,
        )[0]

    def child(shard: Column, shards: Column, quotas: Column) -> Column:
        held = F.filter(quotas, lambda quota: quota.blocks > 0)
        return F.struct(
            held.alias("quotas"), shard.alias("shard"), shards.alias("shards")
        )

    def left_part(quota: Column, taken: Column) -> Column:
        return quota.withField("blocks", taken)

    def right_part(quota: Column, taken: Column) -> Column:
        return quota.withField("first", quota["first"] + taken).withField(
            "blocks", quota.blocks - taken
        )

    half = F.shiftright("shards", 1)
    total = F.aggregate(
        "quotas.blocks", F.lit(0).cast("long"), lambda so_far, blocks: so_far + blocks
    )
    full_urn = urn(
        total, F.floor(total * half / F.col("shards")), F.array().cast("array<long>")
    )
    left = child(F.col("shard"), half, F.zip_with("quotas", "taken", left_part))
    right = child(
        F.col("shard") + half,
        F.col("shards") - half,
        F.zip_with("quotas", "taken", right_part),
    )
    return (
        nodes.withColumn(
            "taken", F.aggregate("quotas", full_urn, draw, lambda rest: rest.taken)
        )
        .select(F.inline(F.array(left, right)))
        .filter(F.col("shards") > 0)
    )
