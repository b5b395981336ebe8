"""Encode texts into SentencePiece vocabulary pieces and decode them again.

A text is cut into words that carry their leading space as the word mark. The
distinct words of a batch are sorted, which walks their trie depth first: each word
keeps the forward scores of the prefix it shares with the word before it, so a
common prefix is scored once. Each word gets the pieces with the highest total
log-probability; a character without a piece is spelled in byte pieces, so decoding
always gives back the exact text, whatever its characters. Null and empty texts have
no pieces and decode to the empty text; repeated rows each get their own result.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobsift.llm.batches import keyed_texts, map_slices

WORD = re.compile(r" ?\w+| ?[^\w\s]+|\s")
MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Score of a character that is spelled in bytes, far below any piece.
BYTE_SCORE = -40.0
MISSING = (0, 0.0)
# Encoded words a task keeps; older ones are forgotten together beyond that.
CACHED_WORDS = 500_000


class Vocabulary(NamedTuple):
    """Scored pieces with plain spaces for marks, and the bytes that each id stands for.

    ``pieces`` also holds every ending of a piece, with None where it is no piece
    itself, so a search backwards from a character can stop early.
    """

    pieces: dict[str, tuple[int, float] | None]
    byte_ids: list[int]
    surface: list[bytes]

    def spell(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each row of pieces; ``ends`` has the row boundaries in ``ids``."""
        sizes = np.array([len(s) for s in self.surface])
        first = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        every, n = np.frombuffer(b"".join(self.surface), np.uint8), sizes[ids]
        bounds = np.concatenate([[0], np.cumsum(n)])
        data = every[np.repeat(first[ids] - bounds[:-1], n) + np.arange(bounds[-1])].tobytes()
        cuts = bounds[ends]
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; by default the one in the folder ``TOKENIZER_DIR`` names.

    A model that stores merge ranks instead of log-probabilities gets those of a
    Zipf distribution over the ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    scores = [model.get_score(i) for i in ids]
    ranked = min(scores) < -1000 and all(s == int(s) for s in scores)
    pieces, byte_ids, surface = {}, [0] * 256, [b""] * len(scores)
    for i in ids:
        text = model.id_to_piece(i).replace(MARK, " ")
        if model.is_byte(i):
            value = int(text[3:5], 16)
            byte_ids[value], surface[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[text] = (i, -math.log(2 - scores[i]) - math.log(math.log(len(scores))) if ranked else scores[i])
            surface[i] = text.encode()
    endings = dict.fromkeys(text[i:] for text in pieces for i in range(1, len(text)))
    return Vocabulary(endings | pieces, byte_ids, surface)


def shared_length(a: str, b: str) -> int:
    if b.startswith(a):
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def encode_words(words: list[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """The best pieces of each distinct word, as packed 32-bit ids."""
    pieces, byte_ids = vocabulary.pieces, vocabulary.byte_ids
    encoded: dict[str, bytes] = {}
    # For each end in the current word: the best score, where its last piece starts, and that piece.
    best, starts, chosen, last = [0.0], [0], [-1], ""
    for word in sorted(words):
        kept = shared_length(last, word) + 1
        del best[kept:], starts[kept:], chosen[kept:]
        for end in range(kept, len(word) + 1):
            top, origin, choice = -math.inf, end - 1, -1
            for start in range(end - 1, -1, -1):
                piece = pieces.get(word[start:end], MISSING)
                if piece is None:
                    continue
                if piece is MISSING:
                    break
                total = best[start] + piece[1]
                if total > top:
                    top, origin, choice = total, start, piece[0]
            if choice < 0:
                top = best[end - 1] + BYTE_SCORE
            best.append(top)
            starts.append(origin)
            chosen.append(choice)
        path, end = [], len(word)
        while end:
            if chosen[end] >= 0:
                path.append(chosen[end])
            else:
                path += (byte_ids[b] for b in reversed(word[end - 1].encode("utf-8")))
            end = starts[end]
        path.reverse()
        encoded[word] = pack(f"{len(path)}i", *path)
        last = word
    return encoded


class Encoder:
    """Encodes texts and keeps the pieces of words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [WORD.findall(t) if t else [] for t in texts]
        distinct = set().union(*cut)
        new = distinct - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, distinct
        self.known.update(encode_words(list(new), self.vocabulary))
        pieces = self.known.__getitem__
        return [b"".join(map(pieces, words)) for words in cut]



def encode(df: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, its pieces, and the SHA-256 of the text decoded from them again."""
    encoders: list[Encoder] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encoders:
            encoders.append(Encoder(vocabulary))
        packed = encoders[0].encode(batch["text"].to_pylist())
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        ids = np.frombuffer(b"".join(packed), np.int32)
        digests = [hashlib.sha256(t).hexdigest() for t in vocabulary.spell(ids, ends)]
        return pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(digests, pa.string())], [id_column, "pieces", "decoded_sha256"])

    return map_slices(keyed_texts(df, id_column, text_column), run, f"`{id_column}` long, pieces array<int>, decoded_sha256 string")


def decode(df: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", pieces_column: str = "pieces") -> DataFrame:
    """Each row's id and the text that its pieces stand for (null pieces: the empty text)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [ids or [] for ids in batch["pieces"].to_pylist()]
        ends = np.cumsum([0, *map(len, rows)])
        texts = vocabulary.spell(np.array([i for ids in rows for i in ids], np.int64), ends)
        return pa.RecordBatch.from_arrays([batch["id"], pa.array([t.decode() for t in texts], pa.string())], [id_column, "text"])

    source = df.selectExpr(f"`{id_column}` as id", f"`{pieces_column}` as pieces")
    return map_slices(source, run, f"`{id_column}` long, text string")
