"""The vocabulary of a SentencePiece model file, and how texts fall into parts that no piece spans."""

from __future__ import annotations

import os
import re
from pathlib import Path

import sentencepiece

#: SentencePiece writes a space as this character.
SPACE = "▁"

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Cuts around runs of Latin letters as well.
_LATIN_OR_OTHERS = re.compile(f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{_LATIN}{SPACE}]+|{SPACE}+")


def model_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> bytes:
    """The model file's bytes, which tasks receive with their code."""
    return Path(path).read_bytes()


class Vocabulary:
    """Pieces with ids and scores, read from a model's bytes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, size = self.processor, self.processor.vocab_size()
        self.ids = {p.id_to_piece(i): i for i in range(size) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(p.is_byte, range(size))) else None
        self.characters = set().union(*self.ids)
        self.inner_pairs = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        if any(pair[1] == SPACE != pair[0] for pair in self.inner_pairs):
            raise ValueError("pieces that go on after a space are not supported")
        mixed = any(pair[0] != SPACE and len(_LATIN_OR_OTHERS.findall(pair)) > 1 for pair in self.inner_pairs)
        self._chunk = _WORD if mixed else _LATIN_OR_OTHERS

    def chunks(self, text: str) -> list[str]:
        """The normalised text, cut before each run of spaces, and around runs of Latin letters if no piece mixes them with other characters."""
        return self._chunk.findall(self.processor.normalize(text))

    def parts(self, chunk: str) -> list[str]:
        """The chunk, cut wherever two neighbouring characters occur side by side in no piece."""
        cuts = [0, *(i for i in range(1, len(chunk)) if chunk[i - 1 : i + 1] not in self.inner_pairs), len(chunk)]
        return [chunk[a:b] for a, b in zip(cuts, cuts[1:])]

    def unknown_size(self, symbol: str) -> int:
        """Number of tokens for a character without a piece: its UTF-8 bytes, or one unknown token."""
        return len(symbol.encode()) if self.byte_ids else 1


_LOADED: dict[tuple[type, int], object] = {}


def loaded(kind: type, model: bytes):
    """``kind(model)``, built once per Python worker."""
    key = (kind, hash(model))
    if key not in _LOADED:
        _LOADED[key] = kind(model)
    return _LOADED[key]
