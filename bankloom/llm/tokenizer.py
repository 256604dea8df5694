"""Load a byte-level BPE tokenizer file: its pre-tokenization rules, merges and vocabulary."""

import json
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import regex
import tokenizers

# Common pre-tokenization patterns: one keeps each word's leading space, the other drops whitespace.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Vocabularies encode each byte as a printable character: itself, or a code point from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_UNICODE = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

_WORD_CHAR_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]")

# Prefix that distinguishes added tokens from ordinary words. This byte never occurs in UTF-8.
ADDED_TOKEN_MARKER = b"\xff"


class Tokenizer:
    """A tokenizer loaded from a `tokenizers` library JSON file.

    Attributes:
        ids: Token id by token, with each byte encoded as a printable character.
        byte_ids, last_byte_ids: Token id of each byte within a word and at the end of a word.
        merges: Merge rank by pair of adjacent token ids, in rank order.
        merged: Token id produced by each merge, indexed by rank.
        added: Ids of the added tokens, which are matched verbatim, such as the end-of-text token.
        drops_spaces: Whether spaces are only separators, so text can safely be split on any space.
    """

    def __init__(self, path: str) -> None:
        """Load a tokenizer file, raising `ValueError` if it uses unsupported features."""
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        model = spec["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported)),
            "this kind of model",
        )
        self.ids: dict[str, int] = model["vocab"]
        alphabet = bytes(range(256)).decode("latin-1").translate(_BYTE_TO_UNICODE)
        word_suffix = model.get("end_of_word_suffix") or ""
        self.byte_ids = np.array([self.ids[byte] for byte in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [self.ids[byte + word_suffix] for byte in alphabet], np.int32
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = {
            (self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self.merged = np.array(
            [self.ids[left + right] for left, right in pairs], np.int32
        )
        _require_supported(
            len(self.merges) == len(pairs), "a merge that is listed twice"
        )

        for token in spec["added_tokens"]:
            options = ("single_word", "lstrip", "rstrip", "normalized")
            _require_supported(
                not any(map(token.get, options)), f"the options of {token['content']}"
            )
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        self._word = regex.compile(
            _get_word_pattern(_flatten_steps(spec["pre_tokenizer"]))
        )
        self.drops_spaces = (
            self._word.pattern == BARE_WORD_PATTERN and " " not in "".join(self.added)
        )
        normalizers = [
            _build_normalizer(step, self.drops_spaces)
            for step in _flatten_steps(spec["normalizer"])
        ]
        self._normalizers = list(filter(None, normalizers))
        hf_tokenizer = tokenizers.Tokenizer.from_str(content)
        self._original_steps = hf_tokenizer.normalizer, hf_tokenizer.pre_tokenizer

        decoders = [step["type"] for step in _flatten_steps(spec["decoder"])]
        _require_supported(decoders in ([], ["ByteLevel"]), f"the decoders {decoders}")
        self._decodes_bytes = bool(decoders)

    def words(self, texts: Sequence[str]) -> list[list[str | bytes]]:
        """Normalize and pre-tokenize each text, prefixing added tokens with `ADDED_TOKEN_MARKER`."""
        normalized = texts
        for normalize in self._normalizers:
            normalized = map(normalize, normalized)
        words_per_text = list(map(self._word.findall, normalized))

        joined_text = " ".join(texts)
        version_dependent_chars = set(
            filter(_depends_on_unicode_version, set(joined_text))
        )
        if version_dependent_chars or self._added.search(joined_text):
            for index, text in enumerate(texts):
                if not version_dependent_chars.isdisjoint(text) or self._added.search(
                    text
                ):
                    words_per_text[index] = self._unusual_words(text)
        return words_per_text

    def spellings(self) -> tuple[list[bytes | None], bytes]:
        """Return the decoded bytes for each token id, and the separator to put between tokens.

        If the file has no decoder, tokens keep their vocabulary form and are separated by spaces.
        """
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        tokens = {token_id: to_bytes(token) for token, token_id in self.ids.items()}
        tokens |= {token_id: token.encode() for token, token_id in self.added.items()}
        return [*map(tokens.get, range(max(tokens) + 1))], (
            b"" if self._decodes_bytes else b" "
        )

    def _unusual_words(self, text: str) -> list[bytes]:
        (normalizer, pre_tokenizer), words = self._original_steps, []
        for index, segment in enumerate(self._added.split(text)):
            if index % 2:
                words.append(ADDED_TOKEN_MARKER + segment.encode())
            else:
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


def _depends_on_unicode_version(character: str) -> bool:
    """Return whether this is a word character added after Unicode 3.2.

    Libraries may classify these differently, so texts that contain one fall back to the slower
    `tokenizers` library for pre-tokenization.
    """
    is_unassigned_in_3_2 = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return is_unassigned_in_3_2 and bool(_WORD_CHAR_PATTERN.match(character))


def _token_to_bytes(spelled: str) -> bytes:
    return spelled.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _flatten_steps(section: dict | None) -> list[dict]:
    if section is None or section["type"] != "Sequence":
        return [section] if section else []
    (children,) = (value for value in section.values() if isinstance(value, list))
    return [step for child in children for step in _flatten_steps(child)]


def _build_normalizer(step: dict, drops_spaces: bool) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # `tokenizers` lowercases each character on its own, without Python's final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {
            "type": "Replace",
            "pattern": {"Regex": r"\s+" as pattern},
            "content": " ",
        }:
            return None if drops_spaces else partial(regex.compile(pattern).sub, " ")
    raise ValueError(f"the normalizer {step['type']} is not supported")


def _get_word_pattern(steps: Iterable[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACE_PREFIXED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError("only byte-level pre-tokenizers are supported")


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"{feature} is not supported")
