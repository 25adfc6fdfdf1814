"""Pretrained tokenizers, loaded once and serialized with the tasks so that executors do not need the file."""

import base64
import hashlib
import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization pattern, without the rule that leaves the last character of a whitespace run for
# the next word. That rule needs a lookahead, which slows the whole pattern, so texts are pre-split there instead.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Characters with the Unicode White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

Encoder = Callable[[str], np.ndarray]


class Tokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file or a ``.tiktoken`` rank file.

    ``folder`` defaults to ``$TOKENIZER_DIR``. For JSON files, token ids match ``tokenizers`` with
    ``add_special_tokens=False``. Plain byte-level BPE models use ``tiktoken``, which produces the same ids several
    times faster. ``version`` combines the file stem and a content hash, and ``size`` is the highest token id plus one.
    """

    def __init__(self, file: str = DEFAULT_FILE, folder: str | None = None) -> None:
        path = Path(folder or os.environ["TOKENIZER_DIR"], file)
        content = path.read_bytes()
        self.version = f"{path.stem}-{hashlib.sha256(content).hexdigest()[:12]}"
        self._ranks: dict[bytes, int] = {}
        self._special: dict[str, int] = {}
        self._definition = ""
        if path.suffix == ".tiktoken":
            self._ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, content.splitlines())
            }
            ids = self._ranks.values()
        elif _is_plain_byte_bpe(definition := json.loads(content)):
            self._special = {
                token["content"]: token["id"] for token in definition["added_tokens"]
            }
            self._ranks = _decode_byte_ranks(
                definition["model"]["vocab"], self._special
            )
            ids = [*self._ranks.values(), *self._special.values()]
        else:
            self._definition = content.decode()
            ids = tokenizers.Tokenizer.from_str(self._definition).get_vocab().values()
        self.size = max(ids) + 1

    def encoder(self, special_tokens: bool = True) -> Encoder:
        """Return a function that encodes text as token ids. Build it once per task.

        If ``special_tokens`` is false, special token strings in the input are encoded as ordinary text.
        """
        if self._ranks:
            return _build_rank_encoder(
                self._ranks, self._special if special_tokens else {}
            )
        hf_tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        hf_tokenizer.encode_special_tokens = not special_tokens
        return lambda text: np.array(
            hf_tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


def _build_rank_encoder(
    ranks: dict[bytes, int], special_ids: dict[str, int]
) -> Encoder:
    encoding = tiktoken.Encoding(
        "ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special_ids
    )
    not_special = "".join(f"(?!{re.escape(token)})" for token in special_ids)
    split_pattern = re.compile(
        f"[{WHITE_SPACE}](?=[{WHITE_SPACE}]{not_special}[^{WHITE_SPACE}])"
    )
    allowed_special = set(special_ids)

    def encode(text: str) -> np.ndarray:
        split_points = [
            0,
            *(match.end() for match in split_pattern.finditer(text)),
            len(text),
        ]
        parts = [
            encoding.encode_to_numpy(
                text[start:stop], allowed_special=allowed_special, disallowed_special=()
            )
            for start, stop in pairwise(split_points)
        ]
        return np.concatenate(parts, dtype=TOKEN_ID_DTYPE)

    return encode


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Return whether token ids determine merge order and the only preprocessing is the standard byte-level split."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    settings = [
        pre_tokenizer.get("type"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type") != "BPE"
        or definition.get("normalizer")
        or settings != ["ByteLevel", False, True]
    ):
        return False
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ):
        return False
    added_tokens = definition["added_tokens"]
    if any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not token["special"]
        for token in added_tokens
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in added_tokens
    }
    return len(regular_tokens) == 256 + len(merge_ids) and all(
        prev < curr for prev, curr in pairwise(merge_ids)
    )


def _decode_byte_ranks(
    vocabulary: dict[str, int], special_ids: dict[str, int]
) -> dict[bytes, int]:
    """Decode the vocabulary to bytes. The file stores visible Latin-1 bytes as is and maps the rest to U+0100 onward."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 256))
    regular_tokens = (
        (token, rank) for token, rank in vocabulary.items() if token not in special_ids
    )
    return {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in regular_tokens
    }
