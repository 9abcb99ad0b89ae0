"""Pre-tokenization and encoding for a byte-level BPE vocabulary with an end-of-word suffix."""

import json
import re
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import count, pairwise

import pyarrow as pa
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

NORMALIZATION = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Basic Latin, Greek and Cyrillic letters, punctuation, kana, common ideographs and Hangul syllables
# are already in NFC and are stable across Unicode versions. All other characters are normalized
# with the ``tokenizers`` library, because Python's Unicode tables may differ from the library's.
NEEDS_NORMALIZATION_PATTERN = (
    r"[^\x00-\u017f\u0391-\u03a1\u03a4-\u03ce\u0400-\u045f\u2010-\u2027\u20ac\u3001-\u3003"
    r"\u3041-\u3094\u30a1-\u30fc\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e]"
)
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
PRINTABLE_BYTES = frozenset([*range(33, 127), *range(161, 173), *range(174, 256)])


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding, parsed from a ``tokenizers`` JSON file."""

    tokens: pa.StringArray
    specials: dict[str, int]
    pattern: str
    byte_ids: list[int]
    last_byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]

    @classmethod
    def from_json(cls, content: str) -> "Vocabulary":
        """Parse a lowercasing BPE tokenizer with an end-of-word suffix; reject any other kind."""
        spec = json.loads(content)
        model = spec["model"]
        pattern = _word_pattern(spec)
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in [*ids.items(), *specials.items()]
        }
        code_points = count(256)
        chars = [
            chr(byte if byte in PRINTABLE_BYTES else next(code_points))
            for byte in range(256)
        ]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            tokens=pa.array([id_to_token.get(i) for i in range(max(id_to_token) + 1)]),
            specials=specials,
            pattern=pattern,
            byte_ids=[ids[char] for char in chars],
            last_byte_ids=[ids[char + suffix] for char in chars],
            ranks={
                (ids[left], ids[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged_ids=[ids[left + right] for left, right in merges],
        )

    def words(self, lines: str) -> list[str]:
        """Split newline-terminated lines into normalized words, special tokens and newlines."""
        find_words = regex.compile(f"{self.pattern}|\n").findall
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_re = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        slow_path_re = re.compile(f"{NEEDS_NORMALIZATION_PATTERN}|{special_re.pattern}")
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)

        words, pos = [], 0
        while match := slow_path_re.search(lines, pos):
            start = lines.rfind("\n", 0, match.start()) + 1
            words += find_words(lines[pos:start].lower())
            pos = lines.index("\n", start)
            for part in special_re.split(lines[start:pos]):
                if part in self.specials:
                    words.append(part)
                else:
                    pre_tokens = splitter.pre_tokenize_str(
                        normalizer.normalize_str(part)
                    )
                    words.extend(word for word, _ in pre_tokens)
        return words + find_words(lines[pos:].lower())

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Apply BPE merges to a word in O(n log n), lowest rank first and leftmost on ties."""
        get_rank = self.ranks.get
        ids = [
            None,
            *map(self.byte_ids.__getitem__, word[:-1]),
            self.last_byte_ids[word[-1]],
            None,
        ]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        pair_ranks = enumerate(map(get_rank, pairwise(ids)))
        heap = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            removed_pos = next_pos[pos]
            if get_rank((ids[pos], ids[removed_pos])) != rank:
                continue
            ids[pos], ids[removed_pos] = self.merged_ids[rank], None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], ids[pos]))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((ids[pos], ids[right]))) is not None:
                heappush(heap, (rank, pos))
        return tuple([token for token in ids if token is not None])


def _word_pattern(spec: dict) -> str:
    """Validate that the tokenizer spec uses only supported features and return its word regex."""
    model = spec["model"]
    has_unsupported_options = any(
        model.get(option)
        for option in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ) or any(
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    match spec:
        case {
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {"type": "BPE", "end_of_word_suffix": str()},
            "decoder": None,
        } if (
            steps == NORMALIZATION and not has_unsupported_options
        ):
            if not any(" " in word for word in regex.findall(pattern, "a a 1 1 ! !")):
                return pattern
    raise ValueError("Only a lower-casing byte-level BPE with word ends is supported.")
