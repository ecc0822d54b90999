"""Token ids of whole texts, with every distinct stretch of text encoded once."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Sequence

import numpy as np

# Runs of Latin letters, ASCII digits or ASCII marks, with a space before or
# not, and line breaks. The apostrophe is left out, as it can start a unit.
UNITS = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+| ?[0-9]+| ?[!-&(-/:-@\[-`{-~]+|\n")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> tuple[str, bytes]:
    """A vocabulary file's name and content; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return name, file.read()


def version(name: str, content: bytes) -> str:
    """A digest that changes with the vocabulary or its library."""
    return hashlib.sha256(os.path.splitext(name)[1].encode() + b"\0" + content).hexdigest()


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


def worker_encoder(shared: dict) -> Encoder:
    """The encoder of this Python worker, made on first use.

    ``shared`` is the value of a broadcast dictionary with the vocabulary file
    under ``tokenizer``. A worker keeps that value, and so the pieces that
    its encoder knows, from one task to the next.
    """
    if "encoder" not in shared:
        shared["encoder"] = Encoder(*shared["tokenizer"])
    return shared["encoder"]


class Pieces(dict):
    """Each piece's ids, encoded when first asked for."""

    def __init__(self, encoder: Encoder) -> None:
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encoder.piece(piece)
        return ids


class Encoder:
    """Encodes texts with the library that the file belongs to, adding no special tokens.

    Byte-level vocabularies never merge across a space that follows a visible
    character. There, texts are cut at such spaces and each distinct piece
    goes through the library once; at most ``remembered`` pieces are kept.
    """

    def __init__(self, name: str, content: bytes, remembered: int = 900_000) -> None:
        self.known = Pieces(self)
        self.remembered = remembered
        self.cuts = False
        if name.endswith(".model"):
            import sentencepiece
            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.pieces = None
        self.library = Tokenizer.from_str(content.decode())
        self.library.no_truncation()
        self.library.no_padding()
        plan = json.loads(content)
        steps = plan.get("pre_tokenizer") or {}
        self.letters = byte_letters()
        self.special = [t["content"] for t in plan.get("added_tokens", [])]
        self.cuts = (steps.get("type") == "ByteLevel" and steps.get("use_regex", True)
                     and not steps.get("add_prefix_space") and plan.get("normalizer") is None)
        self.units: dict[str, bytes] = {}

    def whole(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, straight from the library."""
        if self.pieces is not None:
            found = self.pieces.encode(list(texts), num_threads=1)
        else:
            found = (e.ids for e in self.library.encode_batch_fast(list(texts), add_special_tokens=False))
        return [np.array(ids, "<u4").tobytes() for ids in found]

    def split(self, text: str) -> list[str] | None:
        """The text's pieces, or None if it must go through the library whole."""
        if not self.cuts or any(s in text for s in self.special):
            return None
        first, *rest = text.split(" ")
        pieces = [first, *(" " + part for part in rest)] if first else [" " + part for part in rest]
        if " " in pieces or any(p[-1:].isspace() for p in pieces):
            joined = [""]
            for piece in pieces:
                if joined[-1] and not joined[-1][-1].isspace():
                    joined.append(piece)
                else:
                    joined[-1] += piece
            return joined
        return pieces

    def unit(self, unit: str) -> bytes:
        """The ids of a run that the vocabulary's model takes as a unit of its own."""
        ids = self.units.get(unit)
        if ids is None:
            spelled = unit.encode().decode("latin-1").translate(self.letters)
            ids = self.units[unit] = array("I", [t.id for t in self.library.model.tokenize(spelled)]).tobytes()
        return ids

    def piece(self, piece: str) -> bytes:
        """A piece's ids, unit by unit where its units are plain to see."""
        units = UNITS.findall(piece)
        if "\n\n" in piece or "".join(units) != piece:
            return self.whole([piece])[0]
        return b"".join(map(self.unit, units))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.remembered:
            self.known.clear()
            self.units.clear()
        parts = [self.split(text) for text in texts]
        whole = iter(self.whole([t for t, p in zip(texts, parts) if p is None]))
        look = self.known.__getitem__
        return [next(whole) if p is None else b"".join(map(look, p)) for p in parts]
