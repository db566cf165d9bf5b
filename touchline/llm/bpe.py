"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends in exactly one token.  An
automaton over the vocabulary finds the tokens that end at each position; the
right one is the only one that is compatible with the last token of the prefix
before it.  Storing that token per prefix and following the stored lengths
back from the end gives the ids that merging pair by pair would give, in time
linear in the word.
"""

import hashlib
import json
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from touchline.llm.batches import add_columns

#: Stands for the end of a word; no byte-level character maps to it.
END = "\x00"
KNOWN_WORDS = 400_000
NEVER = 1 << 60
#: In printable ASCII this cuts a chunk as the tokenizer's own rule does, without a call into it.
ASCII_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
ASCII_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class PrefixEncoder:
    """Encodes and decodes with the vocabulary and merges of a word-level BPE tokenizer file.

    The file's own normaliser and pre-tokenizer prepare the words.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        if model["type"] != "BPE" or not self.suffix or spec["decoder"] or model.get("continuing_subword_prefix"):
            raise ValueError("a BPE tokenizer with word ends and no decoder is needed")
        self.tools = Tokenizer.from_str(tokenizer_json)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.ids = {self._marked(t): i for t, i in model["vocab"].items()}
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.added.items()}
        self.merges, self.formed = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(self._marked, merge.split(" ") if isinstance(merge, str) else merge)
            self.merges[left, right] = rank
            self.formed.setdefault(left + right, (rank, left, right))
        self.tokens = {i: t for t, i in self.ids.items()}
        self.pairs: dict[int, bool] = {}
        self.chunks: dict[str, tuple[str, str, int]] = {}
        self.words: dict[str, tuple[str, str, int]] = {}
        self.quick = f'"{json.dumps(ASCII_RULE)[1:-1]}"' in json.dumps(spec["pre_tokenizer"]) and "Lowercase" in json.dumps(spec["normalizer"])
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if self._whole(token):
                self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()

    def _marked(self, token: str) -> str:
        return token[:-len(self.suffix)] + END if token.endswith(self.suffix) else token

    def _whole(self, token: str) -> bool:
        """Whether merging the characters of a token ends in the token itself."""
        if token not in self.formed:
            return len(token.rstrip(END)) == 1
        rank, left, right = self.formed[token]
        return self._apart(left, right, rank)

    def _apart(self, left: str, right: str, until: int) -> bool:
        """Whether no merge across the border of two tokens comes before rank ``until`` or before they are formed.

        Only the pieces that touch the border matter.  They are taken apart in
        reverse order of forming; of equal ranks the merge further left is first.
        """
        own_last = False
        while True:
            rank = self.merges.get((left, right), NEVER)
            if rank < until or own_last and rank == until < NEVER:
                return False
            l_rank, r_rank = (self.formed.get(x, (-1,))[0] for x in (left, right))
            if l_rank < 0 and r_rank < 0:
                return True
            own_last = r_rank >= l_rank
            if own_last:
                until, right = r_rank, self.formed[right][1]
            else:
                until, left = l_rank, self.formed[left][2]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-token, written in byte-level characters."""
        last = [-1] * (len(word) + 2)
        pairs = self.pairs
        for end, (size, token) in self.automaton.iter(word + END):
            end += 1
            if last[end] < 0:
                if end == size:
                    last[end] = token
                    continue
                before = last[end - size]
                if before >= 0:
                    pair = before << 32 | token
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= 4 * KNOWN_WORDS:
                            pairs.clear()
                        fits = pairs[pair] = self._apart(self.tokens[before], self.tokens[token], NEVER)
                    if fits:
                        last[end] = token
        ids, end = [], len(word) + 1
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def pre_tokens(self, text: str) -> list[str]:
        """The words of a text without added tokens, normalised and in byte-level characters."""
        if self.quick and text.isascii() and text.isprintable():
            return ASCII_WORD.findall(text.lower())
        clean = self.tools.normalizer.normalize_str(text) if self.tools.normalizer else text
        return [word for word, _ in self.tools.pre_tokenizer.pre_tokenize_str(clean)]

    def entry(self, ids: list[int]) -> tuple[str, str, int]:
        return " ".join(map(str, ids)), self.decode(ids), len(ids)

    def encode_chunk(self, chunk: str) -> tuple[str, str, int]:
        """A run of text without a space: its ids and its decoded text, each joined by spaces, and the number of ids."""
        found = []
        for i, part in enumerate(self.special.split(chunk) if self.special else [chunk]):
            if i % 2:
                found.append(self.entry([self.added[part]]))
                continue
            for word in self.pre_tokens(part) if part else []:
                entry = self.words.get(word)
                if entry is None:
                    if len(self.words) >= KNOWN_WORDS:
                        self.words.clear()
                    entry = self.words[word] = self.entry(self.encode_word(word))
                found.append(entry)
        return found[0] if len(found) == 1 else self.joined(found)

    @staticmethod
    def joined(found: list[tuple[str, str, int]]) -> tuple[str, str, int]:
        return " ".join([e[0] for e in found]), " ".join([e[1] for e in found]), sum([e[2] for e in found])

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by spaces, as a tokenizer without a decoder gives them."""
        return " ".join(self.names[i] for i in ids)

    def encode_text(self, text: str | None) -> tuple[str, str, int]:
        """Ids, decoded text and number of ids of a whole text.

        No token crosses a space or a line feed, so each distinct chunk between
        them is encoded once and kept, up to a bounded number.
        """
        if not text:
            return "", "", 0
        known, found = self.chunks, []
        for chunk in text.replace("\n", " ").split(" "):
            entry = known.get(chunk)
            if entry is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                entry = known[chunk] = self.encode_chunk(chunk)
            if entry[2]:
                found.append(entry)
        return self.joined(found)


def encode_documents(docs: DataFrame, tokenizer_file: str, text_column: str = "text", with_ids: bool = False,
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_tokens, ids_sha256 and decoded_sha256, and with the ids themselves if asked for.

    ids_sha256 is taken over the decimal ids joined by one space, decoded_sha256
    over the text decoded from them.  Null and empty texts have no tokens.  A
    column of ``docs`` that has one of these names is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", token_ids array<int>" if with_ids else "")

    def start():
        encoder = PrefixEncoder(tokenizer_json)

        def compute(texts):
            rows = []
            for ids, decoded, n in map(encoder.encode_text, texts):
                digests = [hashlib.sha256(x.encode("utf-8")).hexdigest() for x in (ids, decoded)]
                rows.append((n, *digests, np.fromstring(ids, np.int32, sep=" ")) if with_ids else (n, *digests))
            return list(zip(*rows)) or [[] for _ in range(3 + with_ids)]
        return compute
    return add_columns(docs, text_column, schema, start, keep=keep)
