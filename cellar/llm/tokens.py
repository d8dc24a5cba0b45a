"""Exact token counts of documents of any length.

Texts up to the size of a chunk are counted whole.  A huge text is encoded in
overlapping chunks.  A chunk's edges may cut a token, so two neighbours are
joined inside their overlap, at a place where both end a token and white space
follows: no token reaches across it, whatever stands further on.  If the
overlap has no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellar.llm.text import filled

#: Characters of a chunk, and of the overlap of two chunks at first.
CHUNK = 50_000
OVERLAP = 200
#: Characters of texts that are counted together.
TOGETHER = 300_000
#: Words that a task remembers at most, with their token counts once they have recurred.
REMEMBERED = 500_000
#: White space in every definition.  Other kinds stay inside a word and are left to the tokenizer.
SPACES = " \n\t\r"


class TokenCounter:
    """Token counts by a tokenizer that drops white space, so that no token reaches across it.

    Most words recur, so a word met for the second time is encoded by itself
    and remembered.  Words that are new are encoded together, text by text.
    """

    def __init__(self, path: str):
        # Tasks already run side by side; threads of the tokenizer's own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.met: set[str] = set()

    def _encoded(self, texts: list[str]) -> Iterator[int]:
        return map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self.known) + len(self.met) > REMEMBERED:
            self.forget()
        known, met = self.known, self.met
        split = [reduce(lambda text, space: text.replace(space, " "), SPACES[1:], text).split(" ") for text in texts]
        new = [[w for w in words if w not in known] for words in split]
        again = set()
        for words in new:
            for w in words:
                (again if w in met else met).add(w)
        met -= again
        recurring = list(again)
        known.update(zip(recurring, self._encoded(recurring), strict=True))
        rest = self._encoded([" ".join(w for w in words if w not in known) for words in new])
        return [own + sum(map(known.get, words, repeat(0))) for own, words in zip(rest, split, strict=True)]

    def ends(self, text: str) -> list[tuple[int, int]]:
        """(position, tokens so far) at each token end that white space follows, and at the end of the chunk."""
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        found = [(end, k) for k, (_, end) in enumerate(offsets, 1) if end < len(text) and text[end] in SPACES]
        return [*found, (len(text), len(offsets))]


def spliced_count(counter, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, encoded ``chunk`` characters at a time.

    ``counter.ends`` gives the token ends of a chunk that white space follows,
    with the tokens so far, and last the end of the chunk.
    """
    if len(text) <= chunk:
        return counter.counts([text])[0]
    start, stop = 0, chunk
    total, left = 0, counter.ends(text[:stop])
    while stop < len(text):
        wide = overlap
        while True:
            begin = max(start, stop - wide)
            right = counter.ends(text[begin : begin + max(chunk, 2 * wide)])
            # The last end of the left chunk and the first of the right one may be cuts, not ends.
            ends = {begin + at: tokens for at, tokens in right[1:] if begin + at < stop}
            common = next(((at, tokens) for at, tokens in reversed(left) if start + at in ends), None)
            if common or begin == start:
                break
            wide *= 2
        if common is None:
            # No white space since the chunk's start: encode it together with more of the text.
            stop = min(len(text), start + 2 * (stop - start))
            left = counter.ends(text[start:stop])
            continue
        at, tokens = common
        total += tokens - ends[start + at]
        start, stop, left = begin, min(len(text), begin + max(chunk, 2 * wide)), right
    return total + left[-1][1]


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a whole text, without added special tokens; null counts as empty.

    ``tokenizer`` is the path of a tokenizer file that drops white space.  It
    has to be readable on the executors.
    """

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer)
        for batch in texts:
            sizes = batch.str.len()
            short = sizes <= CHUNK
            found = pd.Series(0, batch.index, "int64")
            for _, part in batch[short].groupby(sizes[short].cumsum() // TOGETHER):
                found[part.index] = counter.counts(list(part))
            for place, text in batch[~short].items():
                found[place] = spliced_count(counter, text)
            yield found

    return count(filled(text))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Count the tokens of all documents and mark those that pass a model's context ``limit``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    n_bytes = F.octet_length(filled(F.col("text"))).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), token_count(F.col("text"), path).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
