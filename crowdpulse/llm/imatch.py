"""I-Match document fingerprints, with native expressions only.

Terms that almost every document has say little about a text, and terms that hardly any
other document has are often noise. I-Match keeps the terms between: the lexicon holds
the terms whose inverse document frequency lies in a chosen band. A text's distinct
lexicon terms, sorted, are hashed; texts with equal hashes are near duplicates.

One hash breaks as soon as one term changes. So further hashes are taken over randomised
subsets of the lexicon. Each of 30 seeds has five nested ones, with a quarter of the terms,
a 16th, and so on to a 1024th, and a text is hashed over the smallest in which it has a term.
That leaves only a term or two of a text of any length, and the share of seeds on which two
texts agree tells how alike they are.

The upper end of the band bounds the lexicon: if a term must occur in a thousandth of all
documents, there are at most a thousand times as many terms as the average document has.
This makes it safe to compile the lexicon into the expression, so texts are never
shuffled or exploded to be fingerprinted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored

# Six seeds share one new hash of a term and read ten bits of it each; a subset keeps the terms whose first 2, 4, 6, 8 or 10 of them are zero.
HASHES = 5
SEEDS_A_HASH = 6
SEEDS = HASHES * SEEDS_A_HASH
LEVELS = 5
BITS = 2


def terms(text: Column) -> Column:
    """Sorted hashes of the distinct words of ``text``: runs of letters and digits in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))))


def lexicon(docs: DataFrame, text_col: str = "text", least_share: float = 0.001, most_share: float = 0.05) -> list[int]:
    """Hashes of the terms that occur in ``least_share`` to ``most_share`` of all distinct texts, and in two at least.

    Document frequencies cover all words of all texts. Copies count once together, so a text
    that is often repeated keeps its terms in the band: each of its rows counts as its share
    of one text. Only digests are shuffled to find copies; the list of repeated ones is stored
    first, so Spark knows its size when it chooses how to join it. The result has at most
    ``1 / least_share`` times as many terms as the average text.
    """
    digest = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    texts = stored(docs.select(digest.alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("copies")), "text-digests")
    documents = texts.count()
    repeated = stored(texts.where("copies > 1"), "repeated-texts")
    rows = docs.select(digest.alias("digest"), terms(F.col(text_col)).alias("terms")).join(repeated, "digest", "left")
    shares = rows.select(F.explode("terms").alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    counted = shares.groupBy("term").agg(F.round(F.sum("share")).alias("n"))
    band = F.col("n").between(max(2.0, least_share * documents), max(2.0, most_share * documents))
    return sorted(row["term"] for row in counted.where(band).select("term").collect())


def _hash(some: Column) -> Column:
    return F.right(F.lpad(F.hex(F.xxhash64(some)), 16, "0"), F.lit(8))


def _smallest_subset(some: Column, seed: Column) -> Column:
    """The hashed terms in the seed's smallest subset that has any of them; all if none has."""
    masks = F.array(*[F.lit((1 << BITS * level) - 1).cast("bigint") for level in range(1, LEVELS + 1)])

    def thinner(some: Column, mask: Column) -> Column:
        fewer = F.filter(some, lambda term: F.call_function("shiftright", term, seed * BITS * LEVELS).bitwiseAND(mask) == 0)
        return F.coalesce(F.get(F.filter(F.array(fewer, some), lambda terms: F.size(terms) > 0), F.lit(0)), some)

    return F.aggregate(masks, some, thinner)


def _marks(kept: Column) -> Column:
    """The hash of the sorted terms ``kept``, then one for each seed."""
    hashed = F.transform(F.sequence(F.lit(0), F.lit(HASHES - 1)), lambda i: F.transform(kept, lambda term: F.xxhash64(term, i)))
    seeds = F.sequence(F.lit(0), F.lit(SEEDS_A_HASH - 1))
    subsets = F.transform(hashed, lambda some: F.transform(seeds, lambda seed: _hash(_smallest_subset(some, seed))))
    return F.concat(F.array(_hash(kept)), F.flatten(subsets))


def with_fingerprints(df: DataFrame, lexicon: list[int], columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column; ``columns`` maps new names to text columns.

    A fingerprint is 31 hashes of eight hexadecimal digits, joined by dots: the first over
    all lexicon terms of the text, the others over one random subset each. Equal texts have
    equal fingerprints. For a text without lexicon terms, all its terms take their place. A
    null text counts as empty.
    """
    known = f"transform(terms, some -> filter(some, term -> term in ({', '.join(f'{t}L' for t in lexicon) or 'null'})))"
    rows = df.select(F.struct("*").alias("row"), F.array(*[terms(F.col(c)) for c in columns.values()]).alias("terms"))
    rows = rows.withColumn("kept", F.expr(known))
    rows = rows.withColumn("kept", F.transform("kept", lambda some, i: F.when(F.size(some) > 0, some).otherwise(F.get("terms", i))))
    rows = rows.withColumn("marks", F.transform("kept", lambda kept: F.array_join(_marks(kept), ".")))
    return rows.select("row.*", *[F.col("marks")[i].alias(name) for i, name in enumerate(columns)])


def likeness(a: Column, b: Column) -> Column:
    """Estimated resemblance of two texts, from 0 to 1, by their fingerprints.

    A seed's hash covers only a few terms of either text, so the share of seeds on which
    the texts agree grows with the share of terms that they have in common.
    """
    of_seeds = lambda mark: F.slice(F.split(mark, r"\."), 2, SEEDS)
    return F.size(F.filter(F.zip_with(of_seeds(a), of_seeds(b), lambda x, y: x == y), lambda same: same)) / SEEDS
