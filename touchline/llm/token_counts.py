"""Token counts of documents without producing token ids.

A text is cut into pre-tokens.  Each distinct pre-token of a batch is split
into vocabulary pieces once, and the piece counts are joined to the
pre-token frequencies of every document and added up there.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.batches import add_columns

KNOWN_PIECES = 400_000
#: In printable ASCII this cuts a unit as byte-level pre-tokenizers do, without a call into them.
ASCII_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ A-Za-z0-9]+")
#: White space that is not one lone space or line feed between two other characters, or a marker itself.
UNEVEN = re.compile(r"\s\s|^\s|\s\Z|[^\S \n]|[\x01\x02]")


class PieceCounter:
    """Counts the tokens of texts for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if self.tokenizer.normalizer or any(t.single_word or t.lstrip or t.rstrip for t in added):
            raise ValueError("only byte-level tokenizers with plain added tokens are supported")
        self.special = re.compile("(" + "|".join(re.escape(t.content) for t in added) + ")") if added else None
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> int:
        """Tokens of a text that holds no added token."""
        tokenize = self.tokenizer.model.tokenize
        if text.isascii() and text.isprintable() and "  " not in text and text[-1:] != " ":
            return sum([len(tokenize(p.replace(" ", "Ġ"))) for p in ASCII_PIECE.findall(text)])
        return sum(len(tokenize(p)) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def word(self, word: str) -> int:
        """Tokens of one distinct unit: a word after a space, a word that starts a line, a line feed, or a marked pre-token."""
        n = self.known.get(word)
        if n is None:
            if len(self.known) >= KNOWN_PIECES:
                self.known.clear()
            n = self.known[word] = len(self.tokenizer.model.tokenize(word[1:])) if word[:1] == "\x02" else self.pieces(word[1:] if word[:1] == "\x01" else word if word == "\n" else " " + word)
        return n

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens per text.  White space in runs binds differently, so such texts are cut into pre-tokens by the tokenizer."""
        total, words, lengths = np.zeros(len(texts), np.int64), [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if not text:
                continue
            segments = self.special.split(text) if self.special else [text]
            total[i] = len(segments) // 2
            before = len(words)
            for segment in filter(None, segments[::2]):
                if UNEVEN.search(segment):
                    words += ["\x02" + piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(segment)]
                else:
                    words += ("\x01" + segment.replace("\n", " \n \x01")).split(" ")
            lengths[i] = len(words) - before
        if words:
            units = pa.array(words).dictionary_encode()
            counts = np.fromiter(map(self.word, units.dictionary.to_pylist()), np.int64, len(units.dictionary))
            sums = np.concatenate([[0], np.cumsum(counts[np.asarray(units.indices)])])
            ends = np.cumsum(lengths)
            total += sums[ends] - sums[ends - lengths]
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) per document row.

    Null and empty texts have no bytes and no tokens; repeated rows are counted
    each for itself, and no other column is read.  The tokenizer file is read
    here and sent with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def start():
        return lambda texts, counter=PieceCounter(tokenizer_json): [
            [len(t.encode("utf-8", "replace")) if t else 0 for t in texts], counter.count(texts)]
    counted = add_columns(docs, text_column, "n_bytes long, n_tokens long", start, keep=[id_column])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
