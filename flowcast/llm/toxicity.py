"""Toxicity scores by the nearest labelled examples, with those examples as evidence.

A bounded sample of labelled texts is fitted on: words and word beginnings that are clearly
more common in toxic ones become the vocabulary, and each example a TF-IDF vector over it.
The index lists the examples of each term in blocks and knows each block's greatest weight.
A query adds these up to bounds, and scores blocks from the highest bound down until no
other block can hold a nearer example. So the neighbours are exact, though most blocks are
never read. Their votes count by cosine and by how many labelled texts they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.hashing import IS_PUNCTUATION, LOWER, range_hash, running_hash, text_runs, word_spans
from flowcast.llm.workspace import Workspace
from flowcast.sources.tables import read_table

#: Examples of each class that are fitted on, at most.
SAMPLE = 3_000

#: Terms in the vocabulary, at most, and the least chi-square that a term needs.
VOCABULARY, EVIDENCE = 2_000, 40.0

#: Bytes of a word that count as its beginning; the whole word is a term too.
BEGINNINGS = (4, 5, 7)

NEIGHBOURS, BLOCK = 15, 64

#: Weight of one more term that every text has. It stands for the rest of the text, so that
#: a text with a single doubtful word is nearer to harmless texts than to toxic ones.
REST = 6.0


def term_counts(texts: pa.Array, terms: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's terms and how often they stand there; with ``terms``, as places in that sorted array."""
    for _, data, offsets in text_runs(texts):
        starts, ends, before = word_spans(data, offsets, IS_PUNCTUATION)
        sums = running_hash(LOWER[data])
        kinds = [range_hash(sums, starts, ends), *(range_hash(sums, starts, np.minimum(starts + k, ends)) ^ np.uint64(k) for k in BEGINNINGS)]
        longer = [np.ones(len(starts), dtype=bool), *(ends - starts > k for k in BEGINNINGS)]
        word = np.tile(np.arange(len(starts)), len(kinds))[np.concatenate(longer)]
        found = np.concatenate(kinds)[np.concatenate(longer)]
        if terms is not None:
            place = np.minimum(np.searchsorted(terms, found), max(0, len(terms) - 1))
            known = terms[place] == found if len(terms) else np.zeros(len(found), dtype=bool)
            word, found = word[known], place[known]
        text = np.searchsorted(before, word, side="right") - 1
        order = np.argsort(text, kind="stable")
        bounds = np.searchsorted(text[order], np.arange(len(offsets)))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(found[order[a:b]], return_counts=True) if b > a else (found[:0], np.zeros(0, dtype=np.int64))


@dataclass
class NeighbourIndex:
    """Inverted lists over the examples, cut into blocks of consecutive examples."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray  # labelled texts that each example stands for
    silent: float  # share of toxic ones among texts without any term
    postings: list[tuple[np.ndarray, np.ndarray]]
    tops: np.ndarray  # greatest weight by term and block

    @classmethod
    def build(cls, ids: np.ndarray, toxic: np.ndarray, share: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]) -> NeighbourIndex:
        n, n_toxic = len(ids), max(1, int(toxic.sum()))
        terms, each = np.unique(np.concatenate([t for t, _ in texts] or [np.zeros(0, np.uint64)]), return_inverse=True)
        owner = np.repeat(np.arange(n), [len(t) for t, _ in texts])
        has, hits = np.bincount(each, minlength=len(terms)), np.bincount(each, toxic[owner], len(terms))
        expected, rest = has * n_toxic / max(1, n), np.maximum(has * (n - n_toxic) / max(1, n), 1e-9)
        chi = np.where(hits > expected, (hits - expected) ** 2 * (1 / np.maximum(expected, 1e-9) + 1 / rest), 0)
        chosen = np.sort(np.argsort(-chi, kind="stable")[:VOCABULARY])
        chosen = chosen[chi[chosen] >= EVIDENCE]
        idf = np.log((1 + n) / (1 + has[chosen])) + 1
        index = cls(terms[chosen], idf, ids, toxic, share, 0.0, [], np.zeros((len(chosen) + 1, -(-n // BLOCK))))
        lists: list[list[tuple[int, float]]] = [[] for _ in range(len(chosen) + 1)]
        silent = np.ones(n, dtype=bool)
        for example, (found, counts) in enumerate(texts):
            place = np.searchsorted(index.terms, found)
            known = np.isin(found, index.terms)
            silent[example] = not known.any()
            for term, weight in zip(*(x.tolist() for x in index.vector(place[known], counts[known]))):
                lists[term].append((example, weight))
                index.tops[term, example // BLOCK] = max(index.tops[term, example // BLOCK], weight)
        index.postings = [(np.array([e for e, _ in x], dtype=np.int64), np.array([w for _, w in x])) for x in lists]
        index.silent = float((share * toxic)[silent].sum() / max(1.0, share[silent].sum()))
        return index

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All terms of a text, the one for its rest included, and their weights at length one."""
        weights = np.append((1 + np.log(counts)) * self.idf[terms], REST)
        return np.append(terms, len(self.terms)), weights / np.sqrt((weights**2).sum())

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine, least place first among equals, and their cosines."""
        terms, query = self.vector(terms, counts)
        bounds = query @ self.tops[terms]
        best, cosine = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] < cosine[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), query.tolist()):
                examples, weights = self.postings[term]
                a, b = np.searchsorted(examples, (block * BLOCK, (block + 1) * BLOCK))
                scores[examples[a:b] - block * BLOCK] += weight * weights[a:b]
            own = np.flatnonzero(scores)
            best, cosine = np.concatenate((best, own + block * BLOCK)), np.concatenate((cosine, scores[own]))
            order = np.lexsort((best, -np.round(cosine, 12)))[:NEIGHBOURS]
            best, cosine = best[order], cosine[order]
        return best, cosine

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
        """The weighted share of toxic votes, and the ids of the examples that voted."""
        if not len(terms):
            return self.silent, self.ids[:0]
        best, cosine = self.nearest(terms, counts)
        votes = cosine * self.weight[best] / self.weight.min()
        return float((votes * self.toxic[best]).sum() / votes.sum()), self.ids[best]


def fit_index(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NeighbourIndex:
    """Index of at most ``sample`` texts of each class; ``texts`` has ``id`` and ``text``, ``labels`` has ``id`` and ``toxic``.

    Which ones are taken depends on a hash of the id alone, so only their texts are read for it. Of
    several texts with one id, the least is taken. Texts without a label are left out.
    """
    space = Workspace(texts.sparkSession, "toxicity")
    known = space.keep(texts.select("id").distinct().join(labels.where("toxic in (0, 1)"), "id"), "known")
    sizes = {int(r[0]): r[1] for r in known.groupBy("toxic").count().collect()}
    taken = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(sample) for y in (0, 1)]
    # At most two samples of ids, so they fit into every task.
    taken = F.broadcast(space.keep(taken[0].unionByName(taken[1]), "sample"))
    rows = texts.join(taken, "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))
    rows = rows.orderBy("id").mapInArrow(_example_terms, "id bigint, toxic int, terms binary, counts binary").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    share = np.array([sizes.get(y, 0) / max(1, int((toxic == y).sum())) for y in (0, 1)])
    texts = [(np.frombuffer(t, np.uint64), np.frombuffer(c, np.int64)) for t, c in zip(rows.column("terms").to_pylist(), rows.column("counts").to_pylist())]
    return NeighbourIndex.build(rows.column("id").to_numpy(), toxic, share[toxic], texts)


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, counts = zip(*((t.tobytes(), c.tobytes()) for t, c in term_counts(batch.column(2)))) if batch.num_rows else ((), ())
        columns = [batch.column(0), batch.column(1), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "toxic", "terms", "counts"])


def _scores(index: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.value.score(t, c) for t, c in term_counts(batch.column(2), index.value.terms)]
            columns = [batch.column(0), batch.column(1), pa.array([s for s, _ in found], pa.float64()), pa.array([e.tolist() for _, e in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "evidence"])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``(doc_id, held_out, score, evidence)`` for every row of ``docs``.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1); only rows for which ``learn`` is true are
    learned from. ``score`` runs from 0 to 1, and ``evidence`` lists the nearest examples.

    A text without any term of the vocabulary, null and empty ones included, gets the share
    of toxic ones among such texts and no evidence. Without labels every score is 0. Repeated
    rows each get their row. Other columns are not read; an empty table gives an empty result.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), (~F.coalesce(learn, F.lit(False))).alias("held_out"), F.col(text_col).alias("text"))
    index = docs.sparkSession.sparkContext.broadcast(fit_index(texts.where("not held_out").select("id", "text"), known))
    return texts.mapInArrow(_scores(index), "doc_id bigint, held_out boolean, score double, evidence array<bigint>")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    scores = toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"), learn)
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
