"""Graph construction and feature extraction for the skip-chain CRF.

Nodes are pattern matches, which have fixed labels, and candidate PII tokens, which start with an uppercase letter
or contain a digit. Nodes are encoded as integers during the scan, so a text with millions of tokens needs only
a few arrays rather than one object per token.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tidings.llm.crf import UNLABELLED, NO_FEATURE, Graph
from tidings.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    extract_digits,
    is_card_number,
    find_pattern_spans,
)
from tidings.llm.pii_words import CLASS_BY_WORD, SURNAME_SUFFIXES

PII_KINDS = (*PATTERN_KINDS, "name", "secret")
LABELS = {kind: label for label, kind in enumerate(("other", *PII_KINDS))}
TOKEN_JOINERS = (" ", ") ")
NEIGHBOUR, REPEAT, SIMILAR = range(3)
_LEXICAL_TEMPLATES = ("word", "last two letters", "last three letters")
FEATURE_TEMPLATES = (
    *("shape", "shape and gap", "class and gap", *_LEXICAL_TEMPLATES),
    *(
        "word before",
        "class before",
        "second class before",
        "classes around",
        "sign after",
        "class after",
    ),
    "mention",
)
_CONTEXT_CHARS = 32
_PUNCTUATION = ".,:;!?()'"
_MENTION_STEPS = 3
_MUTE_BEFORE = ("plain", "link", "itself", "capital")
_TELLING_AFTER = ("act", "head")
_MIN_NUMBER_LENGTH = 7

# Uppercase letters of the Latin, Greek and Cyrillic alphabets.
_UPPERCASE_LETTERS = "".join(filter(str.isupper, map(chr, range(0x530))))
TOKEN_PATTERN = re.compile(rf"\b(?:[{_UPPERCASE_LETTERS}]|[^\W0-9]*+[0-9])[\w-]*")
_NAME_PART = re.compile(r"[a-z]{3,}")
_ORDINARY_WORD = re.compile(r" ([a-z]{3,}+)(?= )")


def extract_context_words(text: str) -> list[str]:
    """Split on whitespace, equals signs and double quotes. Dots and colons stay attached, as in ``Dr.``."""
    return text.replace("=", " ").replace('"', " ").split()


def classify_word(word: str) -> str:
    """Look up a word's class, falling back to ``capital`` or ``plain`` based on its first character."""
    return CLASS_BY_WORD.get(word.lower().strip(_PUNCTUATION)) or (
        "capital" if word[:1].isupper() else "plain"
    )


def extract_email_name_parts(email: str) -> list[str]:
    return _NAME_PART.findall(email.lower().partition("@")[0])


def _token_shape(token: str) -> str:
    if token.isalpha():
        return (
            "capital" if token.istitle() else "capitals" if token.isupper() else "mixed"
        )
    digits = token if token.isascii() and token.isdigit() else extract_digits(token)
    if len(digits) + token.count("-") == len(token):
        return (
            "card"
            if is_card_number(digits)
            else f"{min(len(digits), 20)} digits, {'-' in token}"
        )
    return f"{'code' if digits else 'compound'} of {min(len(token) // 8, 3)}"


def _features(
    text: str, start: int, end: int, kind: str | None
) -> tuple[bool, tuple[str, ...]]:
    """Return whether a node has a nearby cue word, and its values for all ``FEATURE_TEMPLATES`` except the last."""
    # Treat the start and end of the text as line boundaries.
    token = text[start:end]
    left = text[max(start - _CONTEXT_CHARS, 0) : start] or ".\n"
    next_char = text[end : end + 1]
    key = token.lower()
    shape = kind or _token_shape(token)
    *_, prev2_word, prev_word = "", "", *extract_context_words(left)
    following = (
        text[end + 1 : end + _CONTEXT_CHARS].split(None, 1)
        if next_char == " "
        else None
    )
    token_class = CLASS_BY_WORD.get(key, shape)
    prev_class = (
        "itself"
        if prev_word.rstrip(_PUNCTUATION) == token
        else classify_word(prev_word)
    )
    next_class = (
        ""
        if not following
        else "itself" if following[0] == token else classify_word(following[0])
    )
    token_class = (
        "surname"
        if token_class == prev_class == "capital" and key.endswith(SURNAME_SUFFIXES)
        else token_class
    )
    # The dot after a title is not a sentence boundary.
    gap = left[-1] if left[-2:-1].isalnum() or prev_class == "title" else left[-2:]
    prev2_class = classify_word(prev2_word)
    is_full_name = (token_class, next_class) == ("given", "capital") or (
        prev_class == "capital" and prev2_class not in _MUTE_BEFORE
    )
    has_cue = (
        prev_class not in _MUTE_BEFORE
        or next_class in _TELLING_AFTER
        or prev2_class == "field"
        or is_full_name
    )
    return has_cue or token_class == "surname", (
        *(shape, shape + gap, token_class + gap, key, key[-2:], key[-3:]),
        *(
            prev_word.lower(),
            f"{prev_class} {token_class}",
            f"{prev2_class} {prev_class == 'capital'}",
            f"{prev_class}{gap}{next_class}",
        ),
        *(next_char or "\n", f"{token_class} {next_class}"),
    )


def _nodes(text: str, matches: Sequence[Span]) -> Iterator[tuple[int, int, str | None]]:
    """Yield ``(start, end, kind)`` for pattern matches and for the tokens between them, whose kind is ``None``."""
    offset = 0
    for kind, start, end in (*matches, (None, len(text), len(text))):
        if start > offset:
            yield from (
                (*token.span(), None)
                for token in TOKEN_PATTERN.finditer(text, offset, start)
            )
        if kind:
            yield start, end, kind
        offset = max(offset, end)


def _lookup_first_by_key(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the first value for each lookup key, or -1 if the key is missing."""
    unique_keys, first_indices = np.unique(keys, return_index=True)
    if not len(unique_keys):
        return np.full(len(lookup_keys), -1, np.int32)
    positions = unique_keys.searchsorted(lookup_keys).clip(max=len(unique_keys) - 1)
    return np.where(
        unique_keys[positions] == lookup_keys,
        values[first_indices].astype(np.int32)[positions],
        -1,
    )


class MentionGraph:
    """CRF graph for a batch of texts. ``encode_features`` maps feature values to ids, starting at a given template.

    There are three edge types: between adjacent tokens, from a token's first mention to each repeat at any distance,
    and between similar tokens (a name and an email address containing it, or two formats of the same number).
    Mentions with a cue take priority as the first mention. Repeated multi-word names create cycles.
    """

    def __init__(
        self,
        texts: Sequence[str],
        encode_features: Callable[[Sequence[str], int], Iterable[int]],
    ):
        self.matches = [find_pattern_spans(text) for text in texts]
        self._numbered = encode_features
        self._places = array("i")
        self._features = array("i")
        self._known = array("b")
        self._joined = array("i")
        # Tokens are compared by hash, seeded with the row index. The last two arrays hold (hash, node) pairs.
        self._keys = array("Q")
        self._name_parts = array("Q")
        self._number_ends = array("Q")
        self._has_cue = array("b")
        for row, text in enumerate(texts):
            self._read(row, text)
        self.places = np.asarray(self._places).reshape(-1, 3)
        """The ``(row, start, end)`` position of each node."""
        edges = self._edges()
        features = np.asarray(self._features).reshape(-1, len(FEATURE_TEMPLATES)).T
        features[-1] = self._mention_features(*edges[REPEAT])
        # Count a repeated word's lexical features only once, and mask all features of repeats without a cue.
        repeats = edges[REPEAT][1]
        for template in map(FEATURE_TEMPLATES.index, _LEXICAL_TEMPLATES):
            features[template, repeats] = list(encode_features(["(repeat)"], template))
        features[:, repeats[np.asarray(self._has_cue)[repeats] == 0]] = NO_FEATURE
        self.graph = Graph(features, np.asarray(self._known), edges)

    def _read(self, row: int, text: str) -> None:
        prev_end = None
        has_email = any(match.kind == "email" for match in self.matches[row])
        # A local part such as ``sales@`` is not a name if it also appears in the text as a lowercase word.
        lowercase_words = (
            {word[1] for word in _ORDINARY_WORD.finditer(text)} if has_email else set()
        )
        for node, (start, end, kind) in enumerate(
            _nodes(text, self.matches[row]), len(self._known)
        ):
            key, (has_cue, values) = text[start:end].lower(), _features(
                text, start, end, kind
            )
            self._has_cue.append(has_cue)
            self._features.extend(self._numbered(values, 0))
            self._features.append(0)
            self._places.extend((row, start, end))
            self._known.append(LABELS[kind] if kind else UNLABELLED)
            self._keys.append(xxh3_64_intdigest(key.encode(), row))
            if (
                prev_end is not None
                and start - prev_end <= 2
                and text[prev_end:start] in TOKEN_JOINERS
            ):
                self._joined.append(node)
            prev_end = end
            if kind == "email":
                for part in sorted(
                    set(extract_email_name_parts(key)) - lowercase_words
                ):
                    self._name_parts.extend(
                        (xxh3_64_intdigest(part.encode(), row), node)
                    )
            elif len(key) >= _MIN_NUMBER_LENGTH and not key.isalpha():
                if (
                    len(suffix := extract_digits(key)[-_MIN_NUMBER_LENGTH:])
                    == _MIN_NUMBER_LENGTH
                ):
                    self._number_ends.extend(
                        (xxh3_64_intdigest(suffix.encode(), row), node)
                    )

    def _edges(self) -> list[np.ndarray]:
        keys = np.asarray(self._keys)
        adjacent = np.asarray(self._joined)
        nodes = np.arange(len(keys), dtype=np.int32)
        has_cue = np.asarray(self._has_cue) != 0
        cue_order = np.argsort(~has_cue, kind="stable")
        first_mentions = _lookup_first_by_key(keys[cue_order], cue_order, keys)
        emails = _lookup_first_by_key(
            *np.asarray(self._name_parts).reshape(-1, 2).T, keys
        )
        suffix_hashes, number_nodes = np.asarray(self._number_ends).reshape(-1, 2).T
        number_edges = np.stack(
            [
                _lookup_first_by_key(suffix_hashes, number_nodes, suffix_hashes),
                number_nodes.astype(np.int32),
            ]
        )
        similar_edges = np.hstack(
            [
                np.stack([emails, nodes])[:, emails >= 0],
                number_edges[:, number_edges[0] != number_edges[1]],
            ]
        )
        is_first = first_mentions == nodes
        repeat_edges = np.stack([first_mentions, nodes])[:, ~is_first]
        # A frequent name is often next to an unrelated capitalised word; those edges would accumulate evidence against it.
        adjacent = adjacent[
            has_cue[adjacent - 1]
            | has_cue[adjacent]
            | (is_first[adjacent - 1] == is_first[adjacent])
        ]
        return [
            np.stack([adjacent - 1, adjacent]),
            repeat_edges,
            similar_edges[:, is_first[similar_edges[1]]],
        ]

    def _mention_features(
        self, first_mentions: np.ndarray, repeats: np.ndarray
    ) -> np.ndarray:
        """Encode whether each node is a repeat, together with its token's log-scale frequency bucket."""
        counts = np.bincount(first_mentions, minlength=len(self._known)) + 1
        buckets = (
            np.log2(counts, dtype=np.float32)
            .astype(np.int8)
            .clip(max=_MENTION_STEPS - 1)
        )
        buckets[repeats] = buckets[first_mentions] + _MENTION_STEPS
        values = [
            f"{prefix} of {1 << bucket}"
            for prefix in ("first", "repeat")
            for bucket in range(_MENTION_STEPS)
        ]
        return np.array(
            [
                feature_id
                for value in values
                for feature_id in self._numbered([value], len(FEATURE_TEMPLATES) - 1)
            ]
        )[buckets]
