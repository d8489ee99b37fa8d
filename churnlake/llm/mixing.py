"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The cells' token weights are raked until
each margin has its target shares and then scaled to the tokens that the sample is to have. A document
is used as often as its cell's share of the sample holds the cell's tokens: less than once by chance, more
than once by repeats. So the expected tokens of the sample follow all three targets at once, and a rare
cell takes nothing from the others beyond its target share.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import written
from churnlake.llm.words import mix, split_words, text_slices, word_hashes

#: Documents on either side of the median of so many random word scores make 2 ** TOPIC_BITS topics.
TOPIC_BITS = 3
#: Without given targets a margin's shares are raised to this power: large ones shrink, small ones grow.
TEMPER = 0.7
MARGINS = ("source", "lang", "topic")
#: Tokens of the sample over those of the documents. At a half, cells that are to double their share need no repeats.
RATE = 0.5
#: A document is used so often at most, however rare its categories are.
MAX_COPIES = 10


def token_facts(docs: DataFrame) -> DataFrame:
    """`docs` (with `text`) with `n_tokens`, the words of the whole text, and random word scores.

    Each score adds a fixed random sign per word, so texts with the same vocabulary score alike.
    """
    kept = [x for x in docs.columns if x != "text"]
    scores = [f"score_{bit}" for bit in range(TOPIC_BITS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"), lower=True)
            hashes = mix(word_hashes(words.vocabulary)) if len(words.codes) else np.zeros(0, np.uint64)
            n = words.counts()
            signs = [((hashes >> np.uint64(bit)) & np.uint64(1)).astype(float) * 2 - 1 for bit in range(TOPIC_BITS)]
            sums = [np.bincount(words.row, weights=x[words.codes] if len(x) else None, minlength=words.rows) for x in signs]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(x) for x in kept), pa.array(n), *(pa.array(x / np.maximum(n, 1)) for x in sums)],
                names=[*kept, "n_tokens", *scores],
            )

    fields = [f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in kept]
    return docs.mapInArrow(count, ", ".join([*fields, "n_tokens long", *(f"{x} double" for x in scores)]))


def with_topic(facts: DataFrame) -> DataFrame:
    """Topics are the cells between the medians of the scores, over all documents."""
    scores = [f"score_{bit}" for bit in range(TOPIC_BITS)]
    medians = facts.agg(*(F.percentile_approx(x, 0.5).alias(x) for x in scores)).first()
    topic = sum(((F.col(x) > F.lit(medians[x])).cast("int") * 2**bit for bit, x in enumerate(scores)), F.lit(0))
    return facts.withColumn("topic", F.coalesce(topic, F.lit(0))).drop(*scores)


def tempered(cells: pd.DataFrame, margin: str) -> dict[object, float]:
    shares = cells.groupby(margin, dropna=False)["tokens"].sum() ** TEMPER
    return (shares / max(shares.sum(), 1e-300)).to_dict()


def rake(
    cells: pd.DataFrame, targets: Mapping[str, Mapping[object, float]], rounds: int = 500, most: np.ndarray | float = np.inf
) -> np.ndarray:
    """Weights of the cells whose margins have the target shares, as near to the tokens as can be.

    Categories without tokens cannot be met and leave their share to the others; categories without a
    target get none. No weight exceeds `most`; what a cell cannot take goes to the others.
    """
    weight = cells["tokens"].to_numpy(float)
    wanted = []
    for margin, shares in targets.items():
        codes, names = pd.factorize(cells[margin], use_na_sentinel=False)
        stated = {None if pd.isna(k) else k: v for k, v in shares.items()}
        goal = np.array([stated.get(None if pd.isna(x) else x, 0.0) for x in names], float)
        goal = np.where(np.bincount(codes, weights=weight, minlength=len(names)) > 0, goal, 0)
        wanted.append((codes, goal / max(goal.sum(), 1e-300)))
    weight = weight / max(weight.sum(), 1e-300)
    for _ in range(rounds):
        before = weight
        for codes, goal in wanted:
            now = np.bincount(codes, weights=weight, minlength=len(goal))
            weight = np.minimum(weight * np.divide(goal, now, out=np.zeros_like(goal), where=now > 0)[codes], most)
        if np.abs(weight - before).max(initial=0) < 1e-12:
            break
    for _ in range(rounds):
        free = (weight < most) & (weight > 0)
        left = 1 - weight[~free].sum()
        if not free.any() or abs(weight[free].sum() - left) < 1e-12:
            break
        weight = np.where(free, np.minimum(weight * left / weight[free].sum(), most), weight)
    return weight


def mix_sources(
    docs: DataFrame, targets: Mapping[str, Mapping[object, float]] | None = None,
    id_column: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang", seed: int = 1,
    rate: float = RATE, max_copies: int = MAX_COPIES,
) -> DataFrame:
    """`id`, source, lang, topic, `n_tokens`, `probability`, `copies` and `sampled` of each document.

    `targets` gives shares per category of `source`, `lang` and `topic`; the sample is to have `rate` times
    the tokens of `docs`. `copies` tells how often a document is in the sample, `probability` is its chance
    to be there at all. A cell with fewer tokens than it is to give is taken whole and repeated, up to `max_copies`
    times; what is then missing comes from the other cells. Cells go
    through the driver: there is one per source, language and topic, not per document. A null source or language is a category of its own.
    Texts without words have no weight and follow their cell. The draw depends on id and seed only, so
    rows that repeat an id share it. An empty table gives an empty result.
    """
    columns = [F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang")]
    facts = with_topic(written(token_facts(docs.select(*columns, F.col(text).alias("text"))), "token-facts"))
    cells = facts.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).orderBy(*MARGINS).toPandas()
    tokens = cells["tokens"].to_numpy(float)
    most = max_copies * tokens / max(rate * tokens.sum(), 1e-300)
    weight = rake(cells, targets or {margin: tempered(cells, margin) for margin in MARGINS}, most=most)
    uses = np.divide(rate * tokens.sum() * weight, tokens, out=np.zeros_like(weight), where=tokens > 0)
    wanted = [
        (None if pd.isna(row.source) else row.source, None if pd.isna(row.lang) else row.lang, int(row.topic), float(often))
        for row, often in zip(cells.itertuples(), uses)
    ]
    table = docs.sparkSession.createDataFrame(wanted, "cell_source string, cell_lang string, cell_topic int, uses double")
    same = F.col("source").eqNullSafe(F.col("cell_source")) & F.col("lang").eqNullSafe(F.col("cell_lang"))
    drawn = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / float(1 << 53)
    return (
        facts.join(table, same & (F.col("topic") == F.col("cell_topic")))
        .withColumn("copies", (F.floor("uses") + (drawn < F.col("uses") - F.floor("uses")).cast("int")).cast("int"))
        .select(
            "id", "source", "lang", "topic", "n_tokens", F.least("uses", F.lit(1.0)).alias("probability"), "copies",
            (F.col("copies") > 0).alias("sampled"),
        )
    )
