"""Language identification by compression: the language whose sample text compresses a document best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.llm.splits import held_out, sample_per_class
from realtyflow.operators.joins import bounded_broadcast

# Labelled texts per language that the dictionaries are cut from, the places spread over each whole
# text where a sample can be taken, its length, and the size of a dictionary in bytes.
SAMPLE_TEXTS = 400
SAMPLE_PLACES = 8
SAMPLE_CHARS = 125
DICTIONARY_BYTES = 100_000
# Texts are compressed in pieces, each of which sees the whole dictionary.
PIECE_CHARS = 2_000
COMPRESSION_LEVEL = 6
# A prediction is rejected when the runner-up needs less than this share of bytes more.
MIN_MARGIN = 0.02
UNDETERMINED = "und"

# Letters and the marks that belong to them, such as the vowel signs of Hindi, make words.
_OTHER = regex.compile(r"[^\p{L}\p{M}]+")


def letters(text: str) -> str:
    """Lower-cased words with one space for whatever stands between them."""
    return _OTHER.sub(" ", text.lower()).strip()


def evenly(texts: list[list[str]]) -> str:
    """Samples of all texts, as many of each as fit into a dictionary, from places that change from text to text."""
    wanted = min(SAMPLE_PLACES, max(1, DICTIONARY_BYTES // (len(texts) * SAMPLE_CHARS)))
    step = SAMPLE_PLACES // wanted
    return "\n".join(letters(samples[(i + k * step) % SAMPLE_PLACES]) for i, samples in enumerate(texts) for k in range(wanted))


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary of lower-cased sample text per language of labelled rows (doc_id, text, lang)."""
    labelled = labelled.filter("lang is not null and text is not null and doc_id is not null")
    # The draw needs no texts; only those of the drawn rows are read.
    drawn = sample_per_class(labelled.select("doc_id", "lang"), "lang", SAMPLE_TEXTS).select("doc_id", "lang").distinct()
    spread = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) / (SAMPLE_PLACES - 1)
    samples = F.array(*[F.substring("text", (spread * k).cast("int") + 1, F.lit(SAMPLE_CHARS)) for k in range(SAMPLE_PLACES)])
    texts: dict[str, list[list[str]]] = {}
    for r in labelled.join(bounded_broadcast(drawn), ["doc_id", "lang"]).select("lang", samples.alias("samples")).orderBy("lang", F.xxhash64("samples")).toLocalIterator():
        texts.setdefault(r["lang"], []).append(r["samples"])
    return {lang: evenly(t).encode()[-DICTIONARY_BYTES:] for lang, t in texts.items()}


def predict(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score, confident) for every row of docs (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sorted(shared.value)
        coders = []
        for name in names:
            raw = zstandard.ZstdCompressionDict(shared.value[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=COMPRESSION_LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=raw, write_checksum=False, write_content_size=False, write_dict_id=False))
        for batch in batches:
            langs, scores, confident = [], [], []
            for text in batch.column(1).to_pylist():
                if not names or text is None or not any(map(str.isalpha, text)):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    confident.append(False)
                    continue
                text = letters(text)
                pieces = [text[i:i + PIECE_CHARS].encode() for i in range(0, len(text), PIECE_CHARS)]
                sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in coders], dtype=float)
                best = int(sizes.argmin())
                # Bytes saved against the others, as if each language had sent the text.
                langs.append(names[best])
                scores.append(float(1 / np.exp2(np.maximum(sizes[best] - sizes, -60)).sum()))
                margin = np.delete(sizes, best).min() / sizes[best] - 1 if len(names) > 1 else 1.0
                confident.append(bool(margin >= MIN_MARGIN))
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64()), "confident": pa.array(confident, pa.bool_())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, confident boolean"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, confident) for every row of docs (doc_id, text, lang, ...).

    Each text is compressed once per language with a dictionary of that
    language's sample text; the smallest result wins. The dictionaries come from
    a bounded sample of the labelled texts outside the held-out third. score: 0
    to 1, from the bytes saved against the other languages. confident is false
    where the margin is too narrow for the prediction to be relied on.

    A null text or one without letters gets ``und`` and score 0, and so does
    every text when no row is labelled. Languages that compress a text equally
    well are taken in alphabetical order. Repeated rows each get a row; an empty
    table gives an empty result; other columns are ignored.
    """
    dictionaries = learn(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    return predict(docs, dictionaries).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "confident")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every row of the documents table."""
    return identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
