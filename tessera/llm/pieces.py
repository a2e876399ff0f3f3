"""SentencePiece encoding and decoding for merge-type (BPE) models.

The encoder does not replay merges over the whole text.  It walks through the text taking
the longest piece that starts at each position and keeps it only if the piece before and the
new one are what merging would make of the two together.  If no piece fits, it steps back and
shortens the last one; a bit field of positions known to fail keeps the walk linear.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁"
# Distinct words whose encoding a worker remembers; the store is emptied when it is full.
REMEMBERED = 400_000


class PieceModel:
    """Vocabulary of a merge-type SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.pieces = [sp.id_to_piece(i) for i in range(n)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(n) if sp.is_byte(i)}
        self.bytes_of = {i: b for b, i in self.byte_ids.items()}
        self.unknown = sp.unk_id()
        self.hidden = {i for i in range(n) if sp.is_control(i)}
        special = self.hidden | self.bytes_of.keys() | {self.unknown}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.plain = {p: (str(i), p.replace(SPACE_MARK, " ")) for p, i in self.ids.items()}
        self.score = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.search = ahocorasick.Automaton()
        for p in self.ids:
            self.search.add_word(p, len(p))
        self.search.make_automaton()
        # Texts split before a space mark that follows another character, unless a piece spans such a place.
        self.splits = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in self.ids)
        self.fits: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str | None] = {}
        self.known: dict[str, tuple[str, str]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge adjacent parts, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = self.score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` from single characters ends in exactly these two pieces.

        With an empty ``a``: whether merging reaches ``b`` at all.
        """
        known = self.fits.get((a, b))
        if known is None:
            known = self.fits[a, b] = self.merged(a + b) == ([a, b] if a else [b])
        return known

    def next_shorter(self, piece: str) -> str | None:
        """The longest piece that is a proper prefix of ``piece``."""
        if piece not in self.shorter:
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)
        return self.shorter[piece]

    def _walk(self, text: str) -> list[str]:
        """Pieces of a text all of whose characters are pieces."""
        longest = [1] * len(text)
        for end, n in self.search.iter(text):
            if n > longest[end - n + 1]:
                longest[end - n + 1] = n
        failed, out, at = 0, [], 0
        piece: str | None = text[: longest[0]]
        while True:
            while piece is not None:
                end = at + len(piece)
                if not failed >> end & 1 and self.compatible(out[-1] if out else "", piece):
                    break
                piece = self.next_shorter(piece)
            if piece is None:
                failed |= 1 << at
                piece = out.pop()
                at -= len(piece)
                piece = self.next_shorter(piece)
                continue
            out.append(piece)
            at = end
            if at == len(text):
                return out
            piece = text[at : at + longest[at]]

    def encode_part(self, text: str) -> list[int]:
        """Ids of a stretch of normalised text; characters without a piece become bytes."""
        ids: list[int] = []
        at = 0
        while at < len(text):
            end = at
            while end < len(text) and text[end] in self.ids:
                end += 1
            if end > at:
                ids += [self.ids[p] for p in self._walk(text[at:end])]
            if end < len(text):
                raw = text[end].encode()
                ids += [self.byte_ids[b] for b in raw] if self.byte_ids else [self.unknown]
                end += 1
            at = end
        return ids

    def decode_ids(self, ids: list[int]) -> str:
        """Text of a stretch of ids, the first space included."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes_of:
                raw.append(self.bytes_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            out.append("" if i in self.hidden else " ⁇ " if i == self.unknown else self.pieces[i].replace(SPACE_MARK, " "))
        return "".join(out) + raw.decode("utf-8", "replace")

    def parts(self, text: str) -> list[str]:
        """Stretches of the normalised text that no piece crosses."""
        if not text:
            return []
        if self.splits and SPACE_MARK not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        marked = SPACE_MARK + text.replace(" ", SPACE_MARK)
        return re.findall(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+", marked) if self.splits else [marked]

    def _learn(self, part: str) -> tuple[str, str]:
        marked = part if SPACE_MARK in part else SPACE_MARK + part
        if self.plain.keys() >= set(marked):
            both = [self.plain[p] for p in self._walk(marked)]
            made = (",".join([x[0] for x in both]), "".join([x[1] for x in both]))
        else:
            ids = self.encode_part(marked)
            made = (",".join(map(str, ids)), self.decode_ids(ids))
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[part] = made
        return made

    def encode(self, text: str) -> tuple[str, str]:
        """Ids of a text joined by commas, and the text they decode to."""
        get, learn = self.known.get, self._learn
        both = [get(p) or learn(p) for p in self.parts(text)]
        return ",".join([x[0] for x in both]), "".join([x[1] for x in both])[1:]


MODELS: dict[str, PieceModel] = {}


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``model_path`` is a
    SentencePiece model of merge type, by default ``piece_bpe_32k.model`` in the folder named by
    the environment variable TOKENIZER_DIR; Spark ships it to the executors.  Returns one row for each input row:
    ``doc_id``, ``n_tokens``, ``token_ids`` (comma-joined) and ``decoded``.  A null or empty text has no ids.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    name = os.path.basename(path)
    docs.sparkSession.sparkContext.addFile(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in MODELS:
            with open(SparkFiles.get(name), "rb") as f:
                MODELS[name] = PieceModel(f.read())
        model = MODELS[name]
        for b in batches:
            both = [model.encode(t.as_py() or "") for t in b.column(1)]
            counts = pa.array([x[0].count(",") + 1 if x[0] else 0 for x in both], pa.int64())
            texts = [pa.array([x[i] for x in both], pa.large_string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([b.column(0), counts, *texts], names=["doc_id", "n_tokens", "token_ids", "decoded"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, token_ids string, decoded string")


def token_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, per document."""
    e = encode_documents(docs, model_path)
    return e.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
