"""Scoring texts with a Brown class-based bigram model.

Each word belongs to one class. A text's probability is the product, over its words, of
the probability of the word's class after the class before, and of the word within its
class. Exchange clustering chooses the classes: each unit in turn moves to the class that
raises the likelihood of all neighbouring pairs most, until nothing moves.

This happens in two steps. The first finds the classes themselves from a small matrix of
pairs. A unit is there one of the most frequent words, or all other words that share one of
the most frequent endings. The second counts the neighbours of every single word and moves
each word to the class that its own neighbours favour, all words at once. Endings remain for
words seen once or twice, whose neighbours tell too little, and for words never seen.
The number of classes grows with the vocabulary, and all counts cover the whole training text.

Words are split into a head and a tail. The most frequent ones, a bounded number that
makes up most of all text, are read from a table that every task holds. The others are
joined with their counts and classes.

Tasks read many texts at once, as columns of words and numbers rather than word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored
from crowdpulse.session import ship_package

HEAD_WORDS = 1 << 18
FREQUENT_WORDS = 512
FREQUENT_ENDINGS = 510
ENDING = 3  # bytes
LEAST_CLASSES = 24
LEAST_COUNT = 3  # a word with fewer neighbours than that says nothing about its class
TEXT_AT_ONCE = 12_000_000  # bytes
PLACED_AT_ONCE = 256
END_UNIT, OTHER_UNIT = 0, 1


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def class_count(distinct: int) -> int:
    """Number of classes for a vocabulary: 32 for a million words, twice as many for sixteen times the words."""
    return max(LEAST_CLASSES, round(distinct**0.25))


def exchange_gains(table: np.ndarray, after: np.ndarray, before: np.ndarray, own: np.ndarray, old: np.ndarray) -> np.ndarray:
    """What each word (row) adds to the log likelihood in each class (column), all other words staying where they are.

    ``table`` counts how often each class follows each other, these words included, in class ``old``.
    ``after`` and ``before`` count the classes of the other words beside each word, ``own`` its pairs with itself.
    """
    every = np.arange(len(old))
    gain = np.zeros(after.shape)
    for mine, others, cells in ((after, before, table), (before, after, table.T)):
        word, beside = np.nonzero(mine)
        if not len(word):
            continue
        n, home = mine[word, beside], old[word]
        without = cells.T[beside]  # the table's cells without the word
        without[np.arange(len(word)), home] -= n
        same = np.flatnonzero(beside == home)
        without[same] -= others[word[same]]
        without[same, home[same]] -= own[word[same]]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        gain[word[first]] += np.add.reduceat(_x_log_x(without + n[:, None]) - _x_log_x(without), first, axis=0)
    # A class's pairs with itself are in both sums.
    diagonal = np.tile(np.diag(table), (len(old), 1))
    diagonal[every, old] -= after[every, old] + before[every, old] + own
    gain += _x_log_x(diagonal + after + before + own[:, None]) + _x_log_x(diagonal)
    gain -= _x_log_x(diagonal + after) + _x_log_x(diagonal + before)
    for total, more in ((table.sum(axis=1), after.sum(axis=1) + own), (table.sum(axis=0), before.sum(axis=1) + own)):
        sums = np.tile(total, (len(old), 1))
        sums[every, old] -= more
        gain -= _x_log_x(sums + more[:, None]) - _x_log_x(sums)
    gain[:, 0] = -np.inf  # only for the ends of texts
    return gain


def best_classes(gain: np.ndarray, old: np.ndarray) -> np.ndarray:
    """The class with the largest gain; a word stays where it is unless another class is clearly better."""
    stay = gain[np.arange(len(old)), old]
    return np.where(gain.max(axis=1) > stay + 1e-9 * np.abs(stay), gain.argmax(axis=1), old)


def exchange_clusters(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Class of each unit, given how often each unit (row) is followed by each other (column).

    Unit 0 ends texts and keeps class 0 for itself. The others start in classes by rank of
    frequency and move one at a time, in order of frequency.
    """
    units = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    order = order[order != END_UNIT]
    of = np.zeros(units, np.int64)
    of[order] = 1 + np.arange(units - 1) % (classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for u in order.tolist():
            after, before, own = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            old = of[u]
            after[old] -= own
            before[old] -= own
            new = best_classes(exchange_gains(table, after[None], before[None], own[None], old[None]), old[None])[0]
            if new == old:
                continue
            for place, sign in ((old, -1), (new, 1)):
                table[place] += sign * after
                table[:, place] += sign * before
                table[place, place] += sign * own
            of[u] = new
            member[u] = 0
            member[u, new] = 1
            moved += 1
        if not moved:
            break
    return of


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows, in portions of at most ``TEXT_AT_ONCE`` bytes of ``text`` or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = TEXT_AT_ONCE + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of UTF-8 ``texts`` between ASCII white space, with A-Z in lower case.

    Returns all words in order, the text that each is from, and its place in a row of all
    texts, in which one end stands before the first text and one after each.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words, text = split.flatten(), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)
    if not pc.all(filled).as_py():
        words, text = words.filter(filled), text.filter(filled)
    text = text.to_numpy()
    return words.view(pa.binary()), text, np.arange(1, len(text) + 1) + text


def _in_row(values: np.ndarray, places: np.ndarray, texts: int, end) -> np.ndarray:
    """``values`` of words at their ``places`` in a row of that many ``texts``, and ``end`` at all ends."""
    row = np.full(len(values) + texts + 1, end, values.dtype)
    row[places] = values
    return row


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all rows of ``texts`` (one binary column ``text``)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _portions(batches):
            found = pc.value_counts(_words(part["text"])[0])
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    return texts.mapInArrow(work, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _find(words: pa.Array, among: pa.Array) -> np.ndarray:
    """Place of each word in ``among``, -1 if it is not there."""
    return pc.index_in(words, value_set=among).fill_null(-1).to_numpy().astype(np.int64)


@dataclass
class Vocabulary:
    """The most frequent words, called the head, with their counts, and the unit of every word."""

    head: pa.Array
    counts: np.ndarray
    units: np.ndarray
    endings: dict[bytes, int]

    def read(self, words: pa.Array | list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each word in the head (-1 if not there), units of all words, and where the others are."""
        words = words if isinstance(words, pa.Array) else pa.array(words, pa.binary())
        at = _find(words, self.head)
        units = self.units[at]
        others = np.flatnonzero(at < 0)
        ending = _find(pc.binary_slice(words.take(pa.array(others)), -ENDING), pa.array(self.endings, pa.binary()))
        units[others] = np.array([*self.endings.values(), OTHER_UNIT])[ending]
        return at, units, others


def _count_pairs(texts: DataFrame, vocabulary: Vocabulary, units: int) -> np.ndarray:
    """How often each unit follows each other; every text starts after and ends with unit 0."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(units * units, np.int64)
        for part in _portions(batches):
            words, _, places = _words(part["text"])
            row = _in_row(shared.value.read(words)[1], places, part.num_rows, END_UNIT)
            counts += np.bincount(row[:-1] * units + row[1:], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["pair", "n"])

    summed = texts.mapInArrow(work, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(units * units)
    pairs[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return pairs.reshape(units, units)


def _neighbours(texts: DataFrame, vocabulary: Vocabulary, unit_class: np.ndarray, classes: int) -> DataFrame:
    """``word, beside, n``: how often a class comes before a word (``beside`` is the class) or after it (``classes`` more).

    Pairs of a word with itself count once, under twice ``classes``. A row holds all counts of
    a word in one portion of the texts, as two lists.
    """
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, unit_class))
    kinds = 2 * classes + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, unit_class = shared.value
        for part in _portions(batches):
            words, text, places = _words(part["text"])
            encoded = words.dictionary_encode()
            at = encoded.indices.to_numpy().astype(np.int64)
            units = vocabulary.read(encoded.dictionary)[1][at]
            near = _in_row(unit_class[units], places, part.num_rows, unit_class[END_UNIT])
            again = (at[1:] == at[:-1]) & (text[1:] == text[:-1])
            first, last = np.append(True, ~again)[: len(at)], np.append(~again, True)[: len(at)]
            keys = [at[first] * kinds + near[places[first] - 1], at[last] * kinds + classes + near[places[last] + 1], at[1:][again] * kinds + 2 * classes]
            found, times = np.unique(np.concatenate(keys), return_counts=True)
            word = found // kinds
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            offsets = pa.array(np.append(starts, len(found)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (found % kinds, times)]
            yield pa.RecordBatch.from_arrays([encoded.dictionary.take(pa.array(word[starts])), *lists], names=["word", "beside", "n"])

    return texts.mapInArrow(work, "word binary, beside array<int>, n array<int>")


def place_words(texts: DataFrame, vocabulary: Vocabulary, unit_class: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word, n, class`` of every word: its count, and the class that its own neighbours favour.

    A word with a count below ``LEAST_COUNT`` keeps the class of its unit.

    ``table`` counts the pairs of classes while each word has the class of its unit.
    """
    classes = len(table)
    kinds = 2 * classes + 1
    counted = _neighbours(texts, vocabulary, unit_class, classes).repartition("word")
    listed = counted.groupBy("word").agg(F.collect_list(F.struct("beside", "n")).alias("counts"))
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, unit_class))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, unit_class = shared.value
        for batch in batches:
            old = unit_class[vocabulary.read(batch["word"])[1]]
            lists = batch["counts"].flatten()
            word = batch["counts"].value_parent_indices().to_numpy()[lists.field("beside").value_parent_indices().to_numpy()]
            beside, times = (lists.field(name).flatten().to_numpy() for name in ("beside", "n"))
            first = (beside < classes) | (beside == 2 * classes)  # each occurrence has one neighbour before it
            n = np.bincount(word[first], times[first], len(old)).astype(np.int64)
            new = old.copy()
            often = np.flatnonzero(n >= LEAST_COUNT)
            for start in range(0, len(often), PLACED_AT_ONCE):
                some = often[start : start + PLACED_AT_ONCE]
                cells = slice(*np.searchsorted(word, (some[0], some[-1] + 1)))
                at = np.searchsorted(some, word[cells])
                mine = some[at] == word[cells]
                counts = np.bincount(at[mine] * kinds + beside[cells][mine], times[cells][mine], len(some) * kinds).reshape(-1, kinds)
                before, after, own = counts[:, :classes], counts[:, classes:-1], counts[:, -1]
                new[some] = best_classes(exchange_gains(table, after, before, own, old[some]), old[some])
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(n), pa.array(new.astype(np.int32))], names=["word", "n", "class"])

    return listed.mapInArrow(work, "word binary, n bigint, class int")


TAIL = "array<struct<word: binary, class: int, before: int, after: int>>"
TAIL_TYPE = pa.list_(pa.struct([("word", pa.binary()), ("class", pa.int32()), ("before", pa.int32()), ("after", pa.int32())]))


@dataclass
class Reading:
    """Words of some texts with the classes known from the head.

    ``left`` and ``right`` are the classes of all neighbours in the row of texts (see ``_words``),
    and ``both`` tells which pairs are known. ``tail`` lists each text's words outside the head
    with the classes beside them. Such a word's class is that of its ending, which holds if the
    word was never seen.
    """

    text: np.ndarray
    at: np.ndarray
    of: np.ndarray
    left: np.ndarray
    right: np.ndarray
    both: np.ndarray
    tail: pa.Array


def _read_classes(texts: pa.Array, vocabulary: Vocabulary, unit_class: np.ndarray) -> Reading:
    words, text, places = _words(texts)
    at, units, others = vocabulary.read(words)
    classes = _in_row(unit_class[units], places, len(texts), unit_class[END_UNIT])
    known = _in_row(at >= 0, places, len(texts), True)
    near = lambda place: pa.array(classes[place].astype(np.int32), mask=~known[place])
    place = places[others]
    columns = [words.take(pa.array(others)), pa.array(classes[place].astype(np.int32)), near(place - 1), near(place + 1)]
    offsets = np.append(0, np.cumsum(np.bincount(text[others], minlength=len(texts)))).astype(np.int32)
    tail = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(TAIL_TYPE.value_type)))
    return Reading(text, at, classes[places], classes[:-1], classes[1:], known[:-1] & known[1:], tail.cast(TAIL_TYPE))


def _placed_tail(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``row, n, before, class, after`` of each word in ``tail``; ``n`` is null for a word never seen.

    ``after`` is null if another such word follows, which then has this one's class as ``before``.
    """
    tail = rows.select("row", F.posexplode("tail").alias("at", "t")).select("row", "at", "t.*")
    found = tail.withColumnRenamed("class", "of_ending").join(words, "word", "left").withColumn("class", F.coalesce("class", "of_ending"))
    previous = F.lag("class").over(Window.partitionBy("row").orderBy("at"))
    return found.select("row", "n", F.coalesce("before", previous).alias("before"), "class", "after")


def _count_class_pairs(texts: DataFrame, vocabulary: Vocabulary, unit_class: np.ndarray, words: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other, with each word in the class that ``words`` gives."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, unit_class))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, unit_class = shared.value
        counts = np.zeros(classes * classes, np.int64)
        row = TaskContext.get().partitionId() << 33
        none = pa.array([], pa.list_(pa.int64()))
        for part in _portions(batches):
            read = _read_classes(part["text"], vocabulary, unit_class)
            counts += np.bincount((read.left * classes + read.right)[read.both], minlength=len(counts))
            tails = read.tail.filter(pc.greater(pc.list_value_length(read.tail), 0))
            ids = pa.array(np.arange(row, row + len(tails)))
            row += len(tails)
            yield pa.RecordBatch.from_arrays([ids, tails, pa.nulls(len(tails), none.type)], names=["row", "tail", "counts"])
        yield pa.RecordBatch.from_arrays([pa.array([row]), pa.nulls(1, TAIL_TYPE), pa.array([counts.tolist()], none.type)], names=["row", "tail", "counts"])

    read = stored(texts.mapInArrow(work, f"row bigint, tail {TAIL}, counts array<bigint>"), "class-pairs")
    of_head = read.select(F.posexplode("counts").alias("pair", "n")).where("n > 0")
    pair = lambda left, right: F.col(left) * classes + F.col(right)
    tail = _placed_tail(read.where("tail is not null"), words)
    of_tail = tail.select(F.explode(F.array(pair("before", "class"), pair("class", "after"))).alias("pair"), F.lit(1).cast("bigint").alias("n"))
    summed = of_head.unionByName(of_tail.where("pair is not null")).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(classes * classes)
    table[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    return table.reshape(classes, classes)


@dataclass
class Model:
    """Log10 probabilities of the class model, and the word counts behind them."""

    vocabulary: Vocabulary
    words: DataFrame
    tokens: int
    distinct: int
    ends: int
    unit_class: np.ndarray
    follows: np.ndarray  # class after class
    known: np.ndarray  # to add to the log10 count of a known word of the class
    unseen: np.ndarray  # any unseen word of the class


def train(docs: DataFrame, text_col: str = "text", classes: int | None = None) -> Model:
    """Learn from all texts of ``docs``; null texts count as empty. Without any rows, the model knows no word.

    ``classes`` is by default ``class_count`` of the vocabulary.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    words = stored(count_words(texts), "word-counts")
    ends = docs.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    classes = classes or class_count(distinct)

    # While classes are sought, only the most frequent words are units of their own.
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = top["word"].to_pylist()
    ending = F.substring("word", -ENDING, ENDING)
    others = words.join(F.broadcast(words.sparkSession.createDataFrame([(bytearray(w),) for w in frequent], "word binary")), "word", "left_anti")
    ending = F.when(F.length("word") > ENDING, ending).otherwise(F.col("word"))
    by_ending = others.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"))
    common = [bytes(r["ending"]) for r in by_ending.orderBy(F.desc("n"), "ending").limit(FREQUENT_ENDINGS).collect()]
    endings = {e: 2 + len(frequent) + i for i, e in enumerate(common)}
    units = 2 + len(frequent) + len(common)
    of_top = np.append(2 + np.arange(len(frequent)), OTHER_UNIT)
    vocabulary = Vocabulary(pa.array(frequent, pa.binary()), np.append(top["n"].to_numpy(), 1), of_top, endings)

    pairs = _count_pairs(texts, vocabulary, units)
    of = exchange_clusters(pairs, classes)
    member = np.eye(classes)[of]
    words = stored(place_words(texts, vocabulary, of, member.T @ pairs @ member), "word-classes")

    # Words seen once tell how much of a class is still unseen.
    once = np.zeros(classes)
    for row in words.where("n = 1").groupBy("class").count().collect():
        once[row["class"]] = row["count"]

    # From here on, each word of the head is a unit of its own.
    head = words.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    of_head = np.append(units + np.arange(len(head)), OTHER_UNIT)
    vocabulary = Vocabulary(pa.array(head["word"].to_pylist(), pa.binary()), np.append(head["n"].to_numpy(), 1), of_head, endings)
    unit_class = np.concatenate((of, head["class"].to_numpy().astype(np.int64)))
    table = _count_class_pairs(texts, vocabulary, unit_class, words, classes)
    size = table.sum(axis=0)
    share = (size + 1) / (size.sum() + classes)
    follows = (table + share) / (table.sum(axis=1, keepdims=True) + 1)
    unseen = (once + 0.5) / (size + 1)
    unseen = np.minimum(unseen, 0.9)
    unseen[0] = 0.0
    with np.errstate(divide="ignore"):
        known = np.where(size > 0, np.log10(1 - unseen) - np.log10(np.maximum(size, 1)), 0.0)
        return Model(vocabulary, words, total + ends, distinct + (ends > 0), ends, unit_class, np.log10(follows), known, np.log10(np.maximum(unseen, 1e-300)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of each row's whole text, its end included.

    Returns ``doc_id, n_tokens, n_known, base_score, score``: ``n_known`` counts tokens that
    occur in the training text, ``base_score`` is that of a unigram model with 0.5 added to
    each count, and ``score`` that of the class model. A null text counts as empty and
    consists of its end alone. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model.vocabulary, model.unit_class, model.follows, model.known, model.ends))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, unit_class, follows, known, ends = shared.value
        log_count = np.log10(vocabulary.counts)
        log_half = np.log10(vocabulary.counts + 0.5)
        log_count[-1] = log_half[-1] = 0.0  # for words outside the head, whose part is added later
        row = TaskContext.get().partitionId() << 33
        for part in _portions(batches):
            read = _read_classes(part["text"], vocabulary, unit_class)
            texts = part.num_rows
            total = lambda values: np.bincount(read.text, values, texts)
            n_words, n_known = (np.bincount(text, minlength=texts) for text in (read.text, read.text[read.at >= 0]))
            first = np.append(0, np.cumsum(n_words + 1)[:-1])  # each text's pair with the end before it
            steps = np.add.reduceat(np.where(read.both, follows[read.left, read.right], 0.0), first)
            value = steps + total(log_count[read.at] + np.where(read.at >= 0, known[read.of], 0.0))
            base = total(log_half[read.at]) + np.log10(ends + 0.5)
            columns = [np.arange(row, row + texts), part["doc_id"], n_words + 1, n_known + (ends > 0), base, value, read.tail]
            row += texts
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "tail"])

    schema = f"row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double, tail {TAIL}"
    scored = stored(rows.mapInArrow(work, schema), "scores-without-tail")
    count = F.coalesce("n", F.lit(0))
    of_class = lambda values: F.get(F.lit(values), F.col("class"))
    step = lambda left, right: F.coalesce(F.get(F.lit(model.follows.ravel()), F.col(left) * len(model.follows) + F.col(right)), F.lit(0.0))
    within = F.when(count > 0, F.log10(F.col("n")) + of_class(model.known)).otherwise(of_class(model.unseen))
    tail = (
        _placed_tail(scored, model.words)
        .groupBy("row")
        .agg(
            F.sum(F.when(count > 0, 1).otherwise(0)).alias("more_known"), F.sum(F.log10(count + 0.5)).alias("more_base"),
            F.sum(step("before", "class") + step("class", "after") + within).alias("more_score"),
        )
    )
    more: Column = F.coalesce("more_known", F.lit(0))
    per_token = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return scored.drop("tail").join(tail, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
