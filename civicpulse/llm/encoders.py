"""Tokenizer files as encoders that run inside tasks.

The file is read once where the job is planned and its content is sent with the job, so executors need
no copy of it. Kinds: ``.json`` (the tokenizers library) and ``.model`` (sentencepiece). No begin, end
or other special tokens are added; a special token's own string inside a text is treated as the library
does by default.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PIECE_CHARS = 1 << 14
# The split pattern of byte-level BPE files that name no other.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file, by default the byte-level BPE one, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Kind and content of a tokenizer file, to be sent to tasks."""
    with open(path, "rb") as f:
        return os.path.splitext(path)[1], f.read()


def safe_pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text before spaces that follow a letter or digit.

    The split pattern never joins a letter or digit with white space after it, so the pieces' tokens are
    the text's tokens. A run without such a place stays whole, however long it is.
    """
    start = 0
    while len(text) - start > limit:
        cut = text.rfind(" ", start + 1, start + limit)
        while cut > start and not text[cut - 1].isalnum():
            cut = text.rfind(" ", start + 1, cut)
        if cut <= start:
            found = re.compile(r"(?<=[^\W_]) ").search(text, start + limit)
            if not found:
                break
            cut = found.start()
        yield text[start:cut]
        start = cut
    yield text[start:]


def _byte_of_char() -> dict[str, int]:
    """The byte that each printable stand-in character of a byte-level vocabulary means."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelEncoder:
    """Byte-level BPE from a ``.json`` file, on the faster of two libraries that read such vocabularies.

    Runs of text longer than a piece go to the tokenizers library, whose time does not grow with the
    square of a run's length.
    """

    def __init__(self, content: bytes, parsed: dict):
        import tiktoken

        byte = _byte_of_char()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.core = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = "all" if special else set()
        self.content = content
        self.plain = None
        self.size = max([*ranks.values(), *special.values()]) + 1

    def _encode_piece(self, piece: str) -> np.ndarray:
        if len(piece) <= PIECE_CHARS:
            return self.core.encode_to_numpy(piece, allowed_special=self.special, disallowed_special=())
        if self.plain is None:
            self.plain = LibraryEncoder(self.content)
        return self.plain.encode(piece)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= PIECE_CHARS:
            return self._encode_piece(text)
        return np.concatenate([self._encode_piece(p) for p in safe_pieces(text)])

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(self._encode_piece(t)) for t in texts]

    can_cut = True


class LibraryEncoder:
    """Any ``.json`` file, by the tokenizers library."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.core = Tokenizer.from_str(content.decode())
        self.core.no_truncation()
        self.core.no_padding()
        self.size = self.core.get_vocab_size()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.core.encode(text, add_special_tokens=False).ids, np.uint32)

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.core.encode_batch_fast(texts, add_special_tokens=False)]

    can_cut = False


class SentencePieceEncoder:
    """A ``.model`` file, by sentencepiece."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.core = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self.core.get_piece_size()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.core.encode(text), np.uint32)

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.core.encode(texts, num_threads=1)]

    can_cut = False


def _is_byte_level(parsed: dict) -> bool:
    """Whether byte-level ranks and the usual split pattern alone define the file's tokens."""
    split, model = parsed.get("pre_tokenizer") or {}, parsed["model"]
    plain = all(not t[k] for t in parsed["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    ranks = [model["vocab"].get(m.replace(" ", ""), -1) for m in merges] if model["type"] == "BPE" else []
    return (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split["add_prefix_space"] and not parsed["normalizer"] and plain and ranks == sorted(ranks)
            and not model.get("dropout") and not model.get("ignore_merges"))


@lru_cache(maxsize=2)
def encoder(kind: str, content: bytes) -> ByteLevelEncoder | LibraryEncoder | SentencePieceEncoder:
    """The encoder of a tokenizer file, made once per worker process."""
    if kind == ".model":
        return SentencePieceEncoder(content)
    parsed = json.loads(content)
    return ByteLevelEncoder(content, parsed) if _is_byte_level(parsed) else LibraryEncoder(content)
