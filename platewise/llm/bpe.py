"""BPE encoding that cuts texts where no vocabulary token can reach across.

If two neighbouring bytes stand inside no token of the vocabulary, no merge can ever join them,
so the text may be cut there and the fragments encoded on their own. White space is such a cut
everywhere; further cuts fall inside words. Fragments repeat a lot, so each is encoded once per
worker and looked up afterwards, and the pieces are put together again in order.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from platewise.llm.words import text_groups

CACHE_BYTES = 144 << 20
"""Memory for the fragments that a worker remembers; it starts afresh beyond that."""

ENTRY_BYTES = 250
"""What a remembered word, its pieces and their parts take besides their characters and ids."""

GROUP_BYTES = 1 << 20
"""Texts are encoded in groups of about this many bytes."""

WHITE_SPACE = [256 + byte for byte in b"\t\n\v\f\r "]
"""Characters that stand for white space bytes in a byte-level vocabulary."""

OTHER_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in "\t\n\v\f\r "]
"""White space inside a run of bytes that holds no ASCII white space."""


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which is sent to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class FragmentEncoder:
    """Encodes texts as the tokenizer described by `spec` does, without special tokens added."""

    def __init__(self, spec: str, cache_bytes: int = CACHE_BYTES) -> None:
        described = json.loads(spec)
        model = described["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = BPE(vocab=vocab, merges=merges)
        self.final = BPE(vocab=vocab, merges=merges, end_of_word_suffix=self.suffix) if self.suffix else self.inner
        self.joined = np.zeros((1 << 9, 1 << 9), dtype=bool)
        for token in vocab:
            codes = [ord(c) for c in (token.removesuffix(self.suffix) if self.suffix else token)]
            self.joined[codes[:-1], codes[1:]] = True
        if self.joined[WHITE_SPACE].any() or self.joined[:, WHITE_SPACE].any():
            raise ValueError("tokens of this vocabulary reach across white space")
        apart = [token["content"] for token in described["added_tokens"]] + OTHER_SPACES
        self.apart = re.compile(b"|".join(re.escape(text.encode()) for text in apart)).search
        self.cache_bytes, self.used_bytes = cache_bytes, 0
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.inner_parts: dict[str, bytes] = {}
        self.final_parts: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> None:
        """Encode pre-tokenised pieces, cut at every pair of bytes that no token holds."""
        text = "\n".join(["", *pieces, ""])
        codes = np.frombuffer(text.encode("utf-16-le"), dtype="<u2")
        cuts = (np.flatnonzero(~self.joined[codes[:-1], codes[1:]]) + 1).tolist()
        last: list[bytes] = []
        done = iter(pieces)
        for first, end in zip(cuts, cuts[1:]):
            part = text[first:end]
            if part == "\n":
                continue
            final = text[end] == "\n"
            known = self.final_parts if final else self.inner_parts
            if part not in known:
                model = self.final if final else self.inner
                known[part] = array("I", [t.id for t in model.tokenize(part)]).tobytes()
            last.append(known[part])
            if final:
                self.pieces[next(done)] = b"".join(last)
                last = []

    def learn(self, words: list[bytes]) -> None:
        """Encode words (runs of characters without white space) and remember their ids."""
        odd, plain = [], []
        for word in words:
            (odd if self.apart(word) else plain).append(word)
        for word in odd:
            ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
            self.words[word] = array("I", ids).tobytes()
        text = b" ".join(plain).decode("utf-8")
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        self.encode_pieces(list({piece for piece, _ in pieces}.difference(self.pieces)))
        remaining, ids, reached = iter(plain), [], 0
        for piece, (start, end) in pieces:
            if start > reached and ids:  # the white space between two words
                self.words[next(remaining)] = b"".join(ids)
                ids = []
            ids.append(self.pieces[piece])
            reached = end
        if ids:
            self.words[next(remaining)] = b"".join(ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [text.split() for text in texts]
        words = set(chain.from_iterable(split))
        if self.used_bytes > self.cache_bytes:
            for known in (self.words, self.pieces, self.inner_parts, self.final_parts):
                known.clear()
            self.used_bytes = 0
        new = words.difference(self.words)
        if new:
            self.learn(list(new))
            self.used_bytes += sum(3 * (len(word) + len(self.words[word])) + ENTRY_BYTES for word in new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


class Decoder:
    """Turns ids back into text as the tokenizer does, special tokens included."""

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.plain = json.loads(spec).get("decoder") is None
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(size)]

    def decode(self, ids: bytes) -> str:
        values = np.frombuffer(ids, dtype="<u4").tolist()
        if self.plain:  # without a decoder, tokens are joined by one space
            return " ".join(map(self.tokens.__getitem__, values))
        return self.tokenizer.decode(values, skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(spec: str) -> FragmentEncoder:
    return FragmentEncoder(spec)


@lru_cache(maxsize=1)
def _decoder(spec: str) -> Decoder:
    return Decoder(spec)


def _encode(texts: pa.Array, encoder: FragmentEncoder) -> list[bytes]:
    ids: list[bytes] = []
    for _, data, bounds in text_groups(texts, GROUP_BYTES):
        data = data.tobytes()
        ids += encoder.encode([data[a:b] for a, b in zip(bounds[:-1], bounds[1:])])
    return ids


def token_ids(text: Column | str, spec: str) -> Column:
    """Ids of each text as binary: one little-endian unsigned 32-bit integer per token.

    A null or empty text has no ids (an empty value, never null).
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(spec)
        for texts in batches:
            yield pa.array(_encode(texts, encoder), pa.binary())

    return encode(text)


def decoded_text(ids: Column | str, spec: str) -> Column:
    """The text that the ids of `token_ids` stand for; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(spec)
        for values in batches:
            yield pa.array([decoder.decode(v.as_py() or b"") for v in values], pa.string())

    return decode(ids)


def round_trip(text: Column | str, spec: str) -> Column:
    """struct(token_ids, decoded): both of the above in one worker, which shares the tokenizer's memory."""

    @F.arrow_udf("token_ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(spec), _decoder(spec)
        for texts in batches:
            ids = _encode(texts, encoder)
            decoded = pa.array(map(decoder.decode, ids), pa.string())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["token_ids", "decoded"])

    return encode_and_decode(text)


def encode_documents(documents: DataFrame, spec: str) -> DataFrame:
    """All columns of the documents plus `n_tokens` and `token_ids` (replacing columns so named)."""
    encoded = documents.withColumn("token_ids", token_ids("text", spec))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
