"""Tell the language of a text by which language's sample text helps most to compress it.

A few dozen kilobytes of labelled text for each language serve as a raw
zstandard dictionary: lines from all over the sampled documents.  Lines that another language explains better, such as
quotations, are left out of it.  A whole text is compressed with each
dictionary, by its letters only and a piece at a time; the smallest sum names
the language.  The score is the share of the best
language when every four bytes saved count e-fold; below a minimum the text is
marked as doubtful.

Defined results: texts that are null or have no letter are `und` with score 0,
as is every text when no labelled text was given; ties go to the first language
by name; repeated rows get equal results; an empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts

UNKNOWN = "und"
#: A dictionary draws on so many documents, and takes lines of about so many characters together from each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 96, 600
LINE_CHARS = 200
LEVEL = 3
PIECE_BYTES = 2000
BYTES_PER_E = 4.0
MIN_SCORE = 0.8


def letters(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a space for everything between two words."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ")


class LanguageModel:
    """Compressors for each language, made once in each task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.names = np.array([*sorted(dictionaries), UNKNOWN], dtype=object)
        self.compressors = []
        for name in self.names[:-1]:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(language, score) of each text."""
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best, scores = np.full(len(texts), len(self.names) - 1), np.zeros(len(texts))
        if self.compressors:
            plain = letters(texts)
            for i in np.flatnonzero(known):
                text = plain[int(i)].as_buffer()
                pieces = [text[at:at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]
                sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors])
                best[i] = sizes.argmin()
                scores[i] = 1 / np.exp((sizes.min() - sizes) / BYTES_PER_E).sum()
        return self.names[best], scores


def dictionaries(samples: dict[str, list[str]]) -> dict[str, bytes]:
    """Each language's sample lines, without those that fit another language better.

    Lines are judged by dictionaries of the other half of the documents, so that none vouches for itself.
    """
    kept: dict[str, list[str]] = {name: [] for name in samples}
    for half in (0, 1):
        halves = letters(pa.array(["\n".join(texts[half::2]) for texts in samples.values()], pa.string()))
        judge = LanguageModel({name: text.as_py().encode() for name, text in zip(samples, halves, strict=True)})
        for name, texts in samples.items():
            lines = [line for text in texts[1 - half::2] for line in text.split("\n")]
            kept[name] += [line for line, best in zip(lines, judge(pa.array(lines, pa.string()))[0], strict=True) if best == name]
    texts = letters(pa.array(["\n".join(kept[name] or samples[name]) for name in samples], pa.string()))
    return {name: text.as_py().encode() for name, text in zip(samples, texts, strict=True)}


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language of `labelled`, from its SAMPLE_DOCUMENTS documents with the lowest key hash.

    Of each document's whole text, the lines with the lowest hash are taken.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).cast("string").alias("lang"), F.xxhash64(key).alias("hash"), F.col(key).alias("id"))
    order = Window.partitionBy("lang").orderBy("hash", "id")
    # At most SAMPLE_DOCUMENTS rows for each language.
    chosen = F.broadcast(rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCUMENTS).drop("n"))
    lines = (labelled.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).join(chosen, "id")
             .select("lang", "hash", F.explode(F.regexp_extract_all("text", F.lit(f"[^\\n]{{1,{LINE_CHARS}}}"), F.lit(0))).alias("line"))
             .distinct())
    before = F.sum(F.length("line")).over(Window.partitionBy("lang", "hash").orderBy(F.xxhash64("line"), "line")) - F.length("line")
    texts = (lines.withColumn("before", before).where(F.col("before") < SAMPLE_CHARS).groupBy("lang", "hash")
             .agg(F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("text")).collect())
    found: dict[str, list[str]] = {}
    for row in sorted((r for r in texts if r.text), key=lambda r: (r.lang, r.hash, r.text)):
        found.setdefault(row.lang, []).append(row.text)
    return dictionaries(found)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", text: str = "text",
                       min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document: its language, the score, and whether the margin is too narrow to rely on."""
    models: list[LanguageModel] = []

    def work(texts):
        if not models:
            models.append(LanguageModel(dictionaries))
        names, scores = models[0](texts)
        return {"lang_pred": names, "score": scores, "doubtful": scores < min_score}

    return map_texts(docs, key, text, "lang_pred string, score double, doubtful boolean", work)
