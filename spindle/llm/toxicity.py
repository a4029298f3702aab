"""Score texts for toxicity with a small convolutional network over hashed words.

Words are hashed into buckets with a vector each. A bucket belongs to the most
frequent training word that falls into it; any other word there counts as
unknown, or else a large vocabulary would give each text some word that shares
a bucket with an insult. Filters over one, two and
three neighbouring words slide over the whole text, the strongest answer of
each filter is kept, and a logistic layer weighs them.

The network learns from every labelled text. The texts are dealt into packs of
some thousands. In each round all packs start from the same network and move it
by gradient steps of their own, side by side; the next round starts from the
mean of their moves. Languages differ in how high their harmless texts
score, so the decision threshold is set for each of them, with the language
guessed from the same hashed words. Scores are shifted so that every
language's threshold comes to lie at 0.3.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.tables import written
from spindle.llm.text import id_and_text, id_remainder, slices, word_hashes, words

BUCKETS = 1 << 16
PAD, UNKNOWN = 0, 1
#: Words in fewer training texts are unknown.
LEAST_TEXTS = 5
#: So many missed toxic texts are as bad as one harmless text marked toxic.
FALSE_ALARM_WEIGHT = 5
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
THRESHOLD = 0.3
_PUNCTUATION = bytes.maketrans(b".,;:!?\"'()[]{}<>*#$%&/|_-", b" " * 25)
ROUNDS = 6
#: Labelled texts that learn one after another; packs learn side by side.
PACK = 6000
#: Every fifth text of a pack only sets the thresholds.
KEPT_OUT = 5
#: Words handled at once; a longer text is one unit.
_CHUNK = 50_000
#: Moves are added up as whole numbers of this size, so that their order doesn't matter.
_UNIT = 2.0**-20


def plain_hashes(raw: bytes | None) -> np.ndarray:
    """The hashes of a text's words without punctuation."""
    return word_hashes(words(raw.translate(_PUNCTUATION)) if raw else [])


def word_buckets(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The bucket of each word, then two pads that end the text."""
    buckets = (hashes % np.uint64(BUCKETS)).astype(np.int32)
    return np.concatenate([np.where(owners[buckets] == hashes, buckets, UNKNOWN), [PAD, PAD]]).astype(np.int32)


@dataclass
class ToxicityModel:
    owners: np.ndarray  # bucket: the hash of its word
    vectors: np.ndarray  # bucket x dimension
    filters: list[np.ndarray]  # for each width: (width * dimension) x filter
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float
    languages: np.ndarray  # bucket x language: log probability of the word
    thresholds: np.ndarray  # of the raw score, by language

    def pooled(self, buckets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each text, which start at ``starts``, and its place."""
        padded = self.vectors[np.concatenate([buckets, np.zeros(max(WIDTHS) - 1, np.int32)])]
        best = []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            answer = sum(padded[k : k + len(buckets)] @ filters[k * DIMENSIONS : (k + 1) * DIMENSIONS] for k in range(width))
            best.append(answer + bias)
        answers = np.concatenate(best, axis=1)
        return np.maximum(np.maximum.reduceat(answers, starts, axis=0), 0), answers

    def raw_scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log odds of toxicity before thresholds."""
        return self.pooled(*_joined(texts))[0] @ self.weights + self.bias

    def scores(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability of toxicity of each text, with its language's threshold at 0.3."""
        raw = self.pooled(buckets, starts)[0] @ self.weights + self.bias
        language = np.add.reduceat(self.languages[buckets], starts, axis=0).argmax(axis=1)
        shifted = raw - self.thresholds[language] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])[:-1]]).astype(np.int64)


def _parameters(model: ToxicityModel) -> np.ndarray:
    """All that the network learns as rows of one table: the words' vectors, then everything else."""
    rest = np.concatenate([*(f.ravel() for f in model.filters), *model.biases, model.weights, [model.bias]])
    return np.concatenate([model.vectors, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])


def _with_parameters(model: ToxicityModel, table: np.ndarray) -> ToxicityModel:
    """A network with the parameters of ``table``, which it may change."""
    sizes = [f.size for f in model.filters] + [b.size for b in model.biases] + [model.weights.size, 1]
    parts = np.split(table[BUCKETS:].ravel().copy(), np.cumsum(sizes))
    filters = [part.reshape(f.shape) for part, f in zip(parts, model.filters)]
    return replace(model, vectors=table[:BUCKETS].copy(), filters=filters, biases=parts[len(WIDTHS) : 2 * len(WIDTHS)], weights=parts[-3], bias=float(parts[-2][0]))


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Each pack's number, texts as buckets, labels and language numbers."""
    for batch in batches:
        for number, texts in zip(batch.column(0).to_pylist(), batch.column(1)):
            _, toxic, languages, buckets = (texts.values.field(i) for i in range(4))
            yield number, [np.frombuffer(b, np.uint16).astype(np.int32) for b in buckets.to_pylist()], toxic.to_numpy(), languages.to_numpy()


def _learn(model: ToxicityModel, number: int):
    """How the packs move the parameters in a round, and how many packs move each row of them."""
    # Each round sends the parameters to all tasks, so they go once and in short form.
    sent, nothing = _parameters(model).astype(np.float32), np.zeros(0)
    model = replace(model, owners=nothing, vectors=nothing, languages=nothing)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = sent.astype(float)
        moves, packs = np.zeros(start.shape, np.int64), np.zeros(len(start), np.int64)
        for pack, texts, toxic, _ in _packs(batches):
            own = _with_parameters(model, start)
            training = np.flatnonzero(np.arange(len(texts)) % KEPT_OUT != KEPT_OUT - 1)
            np.random.default_rng([number, pack]).shuffle(training)
            for some in slices(training, 32):
                _step(own, [texts[i] for i in some], toxic[some], 0.1 / (1 + number))
            moved = np.rint((_parameters(own) - start) / _UNIT).astype(np.int64)
            moves += moved
            packs += moved.any(axis=1)
        rows = np.flatnonzero(packs)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(packs[rows]), *map(pa.array, moves[rows].T.copy())], names=["row", "packs", *_MOVES])

    return run


_MOVES = [f"move{i}" for i in range(DIMENSIONS)]


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket: the texts of each label that have it (keys -1 and -2), and its words in each language."""
    for _, texts, toxic, languages in _packs(batches):
        # Bucket and key in one number, which sorts much faster than two.
        keys = [np.unique(t) - (1 + label) * BUCKETS for t, label in zip(texts, toxic)] + [t[:-2] + own * BUCKETS for t, own in zip(texts, languages)]
        both, n = np.unique(np.concatenate(keys).astype(np.int64), return_counts=True)
        buckets, kinds = both % BUCKETS, both // BUCKETS
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(kinds), pa.array(n)], names=["bucket", "kind", "n"])


def _kept_out_scores(model: ToxicityModel):
    """The log odds of the texts that set the thresholds, to a thousandth."""
    model = replace(model, owners=np.zeros(0), languages=np.zeros(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, toxic, languages in _packs(batches):
            out = slice(KEPT_OUT - 1, None, KEPT_OUT)
            raw = [model.raw_scores(part) for part in slices(texts[out], 50)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages[out]), pa.array(np.rint(1000 * np.concatenate([*raw, np.zeros(0)])).astype(np.int64)), pa.array(toxic[out])],
                names=["language", "thousandths", "toxic"],
            )

    return run


def _step(model: ToxicityModel, texts: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
    """One step down the gradient of the log loss; only each filter's strongest place takes part."""
    buckets, starts = _joined(texts)
    pooled, answers = model.pooled(buckets, starts)
    error = 1 / (1 + np.exp(-(pooled @ model.weights + model.bias))) - toxic
    back = error[:, None] * model.weights * (pooled > 0)
    ends = np.append(starts[1:], len(buckets))
    places = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
    model.weights -= rate * (error @ pooled / len(texts) + 1e-4 * model.weights)
    model.bias -= rate * error.mean()
    padded = np.concatenate([buckets, np.zeros(max(WIDTHS) - 1, np.int32)])
    for n, width in enumerate(WIDTHS):
        own = slice(n * FILTERS, (n + 1) * FILTERS)
        seen = padded[places[:, own, None] + np.arange(width)]
        vectors = model.vectors[seen].reshape(len(texts), FILTERS, -1)
        to_vectors = back[:, own, None] * model.filters[n].T
        model.filters[n] -= rate * np.einsum("tf,tfd->df", back[:, own], vectors) / len(texts)
        model.biases[n] -= rate * back[:, own].mean(axis=0)
        np.add.at(model.vectors, seen, -rate * to_vectors.reshape(*seen.shape, DIMENSIONS) / len(texts))
    model.vectors[PAD] = 0


def _threshold(raw: np.ndarray, toxic: np.ndarray, harmless: np.ndarray, otherwise: float) -> float:
    """The cut whose errors weigh least, in the middle of its gap; ``otherwise`` if a class has under 5 texts.

    ``toxic`` and ``harmless`` count the texts with each score of ``raw``.
    """
    if min(toxic.sum(), harmless.sum()) < 5:
        return otherwise
    scores, places = np.unique(raw, return_inverse=True)
    toxic, harmless = np.bincount(places, toxic), np.bincount(places, harmless)
    errors = np.cumsum(toxic) + FALSE_ALARM_WEIGHT * (harmless.sum() - np.cumsum(harmless))
    best = np.flatnonzero(errors[:-1] == errors[:-1].min()) if len(scores) > 1 else np.zeros(1, int)
    cut = best[len(best) // 2]
    return float(scores[cut : cut + 2].mean())


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A thousand texts at a time: their words take far more memory than the texts."""
    return (batch.slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000))


def _perhaps_labelled(marked: DataFrame):
    """Drop most texts without a label and compress the others, so that few bytes travel to meet the labels.

    A bitmap of the labelled ids' hashes tells them apart. It has at most 2**27
    bits (16 MB); with very many labels it only drops fewer texts.
    """
    bits = 1 << min(27, max(15, (16 * marked.count()).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(bits)) + 1
    parts = marked.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part in parts:
        bitmap[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    bitmap = bitmap.ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            places = batch.column(3).to_numpy()
            found = batch.filter(pa.array((bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)))
            packed = [None if raw is None else zlib.compress(raw) for raw in found.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*found.columns[:2], pa.array(packed, pa.binary())], names=["id", "lang", "packed"])

    return run, F.pmod(F.xxhash64("id"), F.lit(bits)).alias("place")


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        hashes = [plain_hashes(packed and zlib.decompress(packed)).view(np.int64) for packed in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hashes, pa.list_(pa.int64()))], names=["id", "toxic", "lang", "hashes"])


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs."""
    for batch in _small(batches):
        hashes, n = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(t.values.to_numpy()) for t in batch.column(0))]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n)], names=["hash", "n"])


def _in_buckets(owners: np.ndarray, languages: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            buckets = [word_buckets(t.values.to_numpy().view(np.uint64), owners).astype(np.uint16).tobytes() for t in batch.column(3)]
            numbers = [languages[lang] for lang in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(numbers, pa.int32()), pa.array(buckets, pa.binary())], names=["id", "toxic", "language", "buckets"]
            )

    return run


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    label_col: str = "toxic", pack: int = PACK, seed: int = 7,
) -> ToxicityModel:
    """Learn from all documents that ``labels`` marks 0 or 1.

    The first dimension of a word's vector starts at how much more often toxic
    texts have it, so that filters need not find rare words by chance. A fifth
    of the texts only sets the thresholds: for each language, where errors
    weigh least. ``pack`` is the number of texts that learn one after another.
    The language column only serves to set thresholds; a null counts as a
    language of its own. Documents or labels that are missing on the other
    side, and null labels, are left out.
    """
    marked = labels.select(labels[id_col].cast("long").alias("id"), labels[label_col].cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    kept, place = _perhaps_labelled(marked)
    texts = written(
        docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[lang_col], F.lit("")).alias("lang"), docs[text_col].cast("binary").alias("raw"))
        .select("*", place).mapInArrow(kept, "id long, lang string, packed binary")
        .join(marked, "id").select("id", "toxic", "lang", "packed")
        .mapInArrow(_labelled_words, "id long, toxic int, lang string, hashes array<long>"),
        "labelled_words",
    )
    sizes = np.ones(2)
    for label, n in texts.groupBy("toxic").count().collect():
        sizes[label] += n
    languages = {row.lang: number for number, row in enumerate(texts.select("lang").distinct().orderBy("lang").collect())}
    frequent = (
        texts.select("hashes").mapInArrow(_text_counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TEXTS)
        .groupBy(F.col("hash").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")).agg(F.max(F.struct("n", "hash")).alias("most")).select("bucket", "most.hash").toPandas()
    )
    owners = np.zeros(BUCKETS, np.uint64)
    owners[frequent["bucket"].to_numpy(np.int64)] = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    owners[[PAD, UNKNOWN]] = 0

    n_packs = max(1, round((sizes.sum() - 2) / pack))
    order = F.xxhash64("id")
    packs = written(
        texts.mapInArrow(_in_buckets(owners, languages), "id long, toxic int, language int, buckets binary")
        .withColumn("pack", F.pmod(order, F.lit(n_packs)))
        # Few packs share a partition, so that they can learn side by side.
        .repartition(4 * n_packs, "pack").groupBy("pack")
        .agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "toxic", "language", "buckets"))).alias("texts")),
        "labelled_packs",
    )
    docs_with, words_in = np.zeros((2, BUCKETS)), np.ones((BUCKETS, max(1, len(languages))))
    counted = packs.mapInArrow(_bucket_counts, "bucket long, kind long, n long").groupBy("bucket", "kind").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64)
    of_label, of_language = counted[counted[:, 1] < 0], counted[counted[:, 1] >= 0]
    docs_with[-1 - of_label[:, 1], of_label[:, 0]] = of_label[:, 2]
    words_in[of_language[:, 0], of_language[:, 1]] += of_language[:, 2]
    share = (docs_with + 10 * sizes[:, None] / sizes.sum()) / sizes[:, None]

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    vectors[:, 0] = np.log(share[1] / share[0])
    vectors[PAD] = 0
    model = ToxicityModel(
        owners, vectors, [random.normal(0, 0.3, (w * DIMENSIONS, FILTERS)) for w in WIDTHS], [np.zeros(FILTERS) for _ in WIDTHS],
        random.normal(0, 0.1, FILTERS * len(WIDTHS)), -2.0, np.log(words_in / words_in.sum(axis=0)).astype(np.float32), np.zeros(words_in.shape[1]),
    )
    model.languages[[PAD, UNKNOWN]] = 0
    schema = ", ".join(f"{name} long" for name in ["row", "packs", *_MOVES])
    for number in range(ROUNDS):
        moves = packs.mapInArrow(_learn(model, number), schema).groupBy("row").agg(*(F.sum(c).alias(c) for c in ["packs", *_MOVES])).toPandas().to_numpy(np.int64)
        table = _parameters(model)
        table[moves[:, 0]] += moves[:, 2:] * _UNIT / moves[:, 1:2]
        model = _with_parameters(model, table)
    model.vectors = model.vectors.astype(np.float32)
    model.filters = [f.astype(np.float32) for f in model.filters]

    scores = (
        packs.mapInArrow(_kept_out_scores(model), "language int, thousandths long, toxic int")
        .groupBy("language", "thousandths").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("harmless")).toPandas().to_numpy(np.int64)
    )
    everywhere = _threshold(scores[:, 1] / 1000, scores[:, 2], scores[:, 3], 0.0)
    for own in range(len(model.thresholds)):
        mine = scores[scores[:, 0] == own]
        model.thresholds[own] = _threshold(mine[:, 1] / 1000, mine[:, 2], mine[:, 3], everywhere)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, score (0 to 1) and predicted (1 from a score of 0.3) for each row.

    Null, empty and blank texts get the score of a text without words. Only
    the text is read; other columns may have any names and values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, waiting, size = [], [], 0
            for raw in batch.column(1).to_pylist():
                waiting.append(word_buckets(plain_hashes(raw), model.owners))
                size += len(waiting[-1])
                if size > _CHUNK:
                    scores.append(model.scores(*_joined(waiting)))
                    waiting, size = [], 0
            if waiting:
                scores.append(model.scores(*_joined(waiting)))
            score = np.concatenate(scores).astype(float) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double, predicted int")


def held_out_toxicity(docs: DataFrame, labels: DataFrame, divisor: int = 4, remainder: int = 2) -> DataFrame:
    """Train on the labels of most documents, set a stable quarter aside, and score all documents.

    ``held_out`` marks the rows whose labels the model has not seen: those
    whose crc32 of the id leaves ``remainder``. Returns doc_id, held_out, score, predicted.
    """
    held_out = id_remainder("doc_id", divisor) == remainder
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
