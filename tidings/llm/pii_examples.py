"""Training data generation for the PII tagger when no annotated data is available.

Corpus passages are weakly labelled by a few rules, which abstain on ambiguous tokens. Synthetic examples mix fake
names and numbers into lines from the corpus. All names, numbers and keys are randomly generated; none is real.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from tidings.llm.common import text_or_empty
from tidings.llm.pii_graph import (
    TOKEN_PATTERN,
    extract_context_words,
    extract_email_name_parts,
    classify_word,
)
from tidings.llm.pii_patterns import Span, is_card_number, find_pattern_spans
from tidings.llm.pii_words import SURNAME_SUFFIXES, NON_PERSON_SUFFIXES, WORDS_BY_CLASS

UNSURE = "unsure"
Example = tuple[str, list[Span]]

# Template syntax: ``{kind:form}`` is a synthetic value, ``<class>`` a random word of that class, ``<Class>`` the same
# in title case. A scenario pairs cue phrases that identify an entity with uncued mentions of it or its variants.
_NAME_CUES = (
    *(
        f"{title} {{name:{form}}}"
        for title in ("<Title>.", "<Title>")
        for form in ("last", "last", "full")
    ),
    *(
        f"{cue} {{name:full}}"
        for cue in ("<Greeting>", "<Greeting>,\n", "<Field>:", "name is", "signed by")
    ),
    *(
        f"{cue} {{name:full}}"
        for cue in ("<relation>", "<relation>,", "<approach>", "<Approach>")
    ),
    *(
        "{name:full} <act>",
        "{name:full} <act>",
        "<Opener> {name:full} <act>",
        "<act> {name:full}",
    ),
    *(f"{cue}{{name:familiar}}" for cue in ("", "", "<link> ", "<link> ", "<Opener> ")),
    *(f"{cue}{{name:surnamed}}" for cue in ("", "", "<link> ", "<link> ", "<Opener> ")),
    *("<Greeting> {name:first},", "<relation> {name:first}"),
    *("{email}", "{email}", "write to {email}", "write to {email}"),
)
_NAME_SCENARIO = (
    _NAME_CUES,
    (
        "{name:first}",
        "{name:last}",
        "{name:last},",
        "<link> {name:last}",
        "{name:full}",
    ),
)
_SCENARIOS = (
    *[_NAME_SCENARIO] * 6,
    (
        ("<dial>: {phone:local}", "<Dial>. {phone:local}", "call {phone:local}"),
        ("{phone:tail}",),
    ),
    (("{phone:world}",), ("{phone:local}", "{phone:tail}")),
    (("{card}", "12 {card}", "card {card:typo}", "Visa: {card:typo}"), ("{card}",)),
    (
        ('<key> = "{secret}"', "<key>={secret}", "<key>: {secret}", "<Key> {secret}"),
        ("{secret}",),
    ),
    (("{ip}",), ("{ip}",)),
)
_HARD_NEGATIVE_TEMPLATES = (
    *(
        f"{cue}{{other:thing}}"
        for cue in ("", "<locator> ", "<article> ", "<link> ", "is ", "Title: ")
    ),
    *(
        f"{cue}{{other:things}}"
        for cue in ("", "<locator> ", "<article> ", "<Article> ", "<link> ")
    ),
    *(
        "{other:last} <Head>",
        "<article> {other:full} <Head>",
        "{other:small} {other:last} <Head>",
    ),
    *(
        "<Modifier> {other:thing}",
        "<link> <Modifier> <Head>",
        "{other:thing} <Head> <act>",
        "<locator> <Time>",
    ),
    *(
        "<Greeting> <Role>,",
        "<Greeting>,\n<Role> <Role>",
        "<Approach> <Role>",
        "<approach> {other:thing} <Role>",
    ),
    *(
        "<Role> <act>",
        "<Opener> <act>",
        "<approach> <Time>",
        ". {other:given}",
        "<locator> {other:given}",
    ),
    *(
        "{other:shout}",
        "{other:shout} {other:shout}",
        "{other:year}",
        "in {other:year}",
    ),
    *(
        "{other:typo}",
        "order {other:typo}",
        "{other:tail}",
        "part {other:tail}",
        "Version {other:version}",
    ),
    *(
        "commit {other:secret}",
        "{other:secret}",
        'sha1 = "{other:secret}"',
        "page {other:small}",
        "call {other:small}",
    ),
)
_NEGATIVE_MENTION_TEMPLATES = (
    ("{other:last}",),
    ("{other:thing}", "{other:thing},", "<link> {other:thing}"),
    ("so. {other:thing}", "so.\n{other:thing}", "so. {other:thing},"),
    ("so.\n{other:first}", "so. {other:first}"),
)
_SLOT = re.compile(r"\{(\w+)(?::(\w+))?\}")
_CLASS_SLOT = re.compile(r"<(\w+)>")
_FILLER_LINES = (
    "It was late, and the train had not come.",
    "We read the report twice. Then we left",
    "and so on",
)
_PHRASE_TEMPLATES = (
    *(cue for cues, _ in _SCENARIOS for cue in cues),
    *_HARD_NEGATIVE_TEMPLATES,
)
_PHRASE_SEPARATORS = (" ", " ", ". ", ", ", "\n", " <link> ", " <locator> ")
_MIN_SECRET_LENGTH = 16

CUE_WORDS = frozenset(
    extract_context_words(
        _CLASS_SLOT.sub(" ", _SLOT.sub(" ", " ".join(_PHRASE_TEMPLATES))).lower()
    )
)


def sample_passages(docs: DataFrame, sample_size: int, passage_chars: int) -> list[str]:
    """Sample up to ``sample_size`` passages, choosing both documents and offsets deterministically by hash."""
    fraction = min(1.0, 2 * sample_size / max(docs.count(), 1))
    sampled_df = docs.filter(
        pmod(xxhash64("text"), lit(1 << 30)) < fraction * (1 << 30)
    )
    start = pmod(
        F.hash("text"), greatest(length(text_or_empty()) - passage_chars + 1, lit(1))
    )
    passages_df = sampled_df.select(
        substring(text_or_empty(), start + 1, passage_chars).alias("passage")
    ).distinct()
    return [
        row.passage
        for row in passages_df.orderBy(xxhash64("passage"), "passage")
        .limit(sample_size)
        .collect()
    ]


def build_training_examples(passages: Sequence[str], n_synthetic: int) -> list[Example]:
    """Return the weakly labelled passages plus ``n_synthetic`` examples generated from their PII-free lines."""
    weak_examples = apply_weak_labels(passages)
    clean_lines = (
        line for text, spans in weak_examples if not spans for line in text.split("\n")
    )
    return weak_examples + generate_synthetic_examples(
        [line for line in clean_lines if re.fullmatch(r"[^0-9@]+", line)], n_synthetic
    )


def apply_weak_labels(passages: Sequence[str]) -> list[Example]:
    """Label tokens using heuristic rules.

    A long value after a keyword such as ``password`` is a secret. A word is non-PII if it also appears in lower case
    in the passages. Otherwise it is a name if it follows a title or occurs in an email address in the same passage,
    and non-PII if it merely starts a sentence. Short tokens with digits are also non-PII; all others are ``UNSURE``.
    """
    lowercase_words = {
        word
        for passage in passages
        for word in re.findall(r"\w+", passage)
        if word.islower()
    }

    def classify_token(token: re.Match, email_names: set[str]) -> str | None:
        word = token[0]
        left = token.string[: token.start()]
        right = token.string[token.end() :]
        prev_class = classify_word(("", *extract_context_words(left))[-1])
        if prev_class == "key" and len(word) >= _MIN_SECRET_LENGTH:
            return "secret"
        if not word.isalpha():
            return UNSURE if len(word) > 6 else None
        if word.lower() in email_names or (
            prev_class == "title" and word.lower() not in lowercase_words
        ):
            return "name" if classify_word(word) in ("capital", "given") else None
        starts_sentence = left.rstrip(" ")[-1:] in ".!?\n" and not re.match(
            " [A-Z]", right
        )
        return None if starts_sentence or word.lower() in lowercase_words else UNSURE

    def label_spans(text: str) -> list[Span]:
        emails = (
            text[start:end]
            for kind, start, end in find_pattern_spans(text)
            if kind == "email"
        )
        email_names = {
            part
            for email in emails
            if len(parts := extract_email_name_parts(email)) > 1
            for part in parts
        }
        return [
            Span(kind, *token.span())
            for token in TOKEN_PATTERN.finditer(text)
            if (kind := classify_token(token, email_names))
        ]

    return [(passage, label_spans(passage)) for passage in passages]


def generate_synthetic_examples(
    lines: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` texts with their spans. Each mentions one PII entity along with hard negatives."""
    rng = random.Random(seed)
    lines = [line.split() for line in (*lines, *_FILLER_LINES)]

    def fill_class_slot(slot: re.Match) -> str:
        word = rng.choice(WORDS_BY_CLASS[slot[1].lower()])
        return word.title() if slot[1].istitle() else word

    examples = []
    for _ in range(count):
        text, spans = "", []
        for phrase, values in _sample_scenario(rng):
            if text or rng.random() < 0.6:
                words = rng.choice(lines)
                start = rng.randrange(len(words) or 1)
                text += " ".join(words[start : start + rng.randint(1, 8)]) + rng.choice(
                    [" ", " ", " ", ". ", ".\n"]
                )
            parts = _SLOT.split(_CLASS_SLOT.sub(fill_class_slot, phrase))
            for prefix, kind, form in zip(parts[::3], parts[1::3], parts[2::3]):
                text += prefix + values[form or kind]
                if kind != "other":
                    spans.append(
                        Span(kind, len(text) - len(values[form or kind]), len(text))
                    )
            text += parts[-1] + _CLASS_SLOT.sub(
                fill_class_slot, rng.choice(_PHRASE_SEPARATORS)
            )
        examples.append((text.rstrip(), spans))
    return examples


def _sample_scenario(rng: random.Random) -> list[tuple[str, dict[str, str]]]:
    """Sample the phrase templates for one text, each paired with its slot values."""
    cues, mentions = rng.choice(_SCENARIOS)
    cue = rng.choice(cues)
    if "{name:" in cue and "full" not in cue:
        mentions = (
            (
                "{name:last}"
                if "familiar" in cue or "surnamed" in cue
                else _SLOT.search(cue)[0]
            ),
        )
    pii_values = _generate_slot_values(rng)
    negative_values = _generate_slot_values(rng)
    is_long = rng.random() < 0.015
    n_repeats = rng.randint(8, 90) if is_long else rng.choice([0, 0, 0, 1, 1, 2, 3, 6])
    phrases = [
        (template, pii_values)
        for template in (cue, *rng.choices(mentions, k=n_repeats))
    ]
    phrases += [
        (template, negative_values)
        for template in rng.choices(_HARD_NEGATIVE_TEMPLATES, k=rng.randint(1, 4))
    ]
    # Place names and common words also repeat in the same contexts, so repetition alone must not signal PII.
    n_repeats = rng.randint(8, 90) if is_long else rng.choice([1, 2, 2, 3, 4, 5, 7, 8])
    negatives = rng.choices(rng.choice(_NEGATIVE_MENTION_TEMPLATES), k=n_repeats)
    phrases += zip(
        [" ".join(negatives)] if rng.random() < 0.1 else negatives,
        [_generate_slot_values(rng)] * n_repeats,
    )
    rng.shuffle(phrases)
    return phrases


def _generate_slot_values(rng: random.Random) -> dict[str, str]:
    def random_word(suffixes: Sequence[str] = ("",)) -> str:
        syllables = map(
            str.__add__,
            rng.choices("bcdfghklmnprstvwyz", k=4),
            rng.choices("aeiou", k=4),
        )
        return "".join(syllables)[: rng.randint(3, 8)] + rng.choice(
            ["", rng.choice(suffixes)]
        )

    def random_digits(count: int) -> str:
        return "".join(rng.choices(string.digits, k=count))

    given = rng.choice(WORDS_BY_CLASS["given"])
    non_person = random_word(NON_PERSON_SUFFIXES)
    first = rng.choice([given, random_word()])
    last = random_word(SURNAME_SUFFIXES)
    area_code = random_digits(3)
    local_number = f"{random_digits(3)}-{random_digits(4)}"
    card_prefix = f"4{random_digits(14)}"
    card = next(
        card_prefix + digit
        for digit in string.digits
        if is_card_number(card_prefix + digit)
    )
    alphabet = rng.choice(["0123456789abcdef", string.ascii_letters + string.digits])
    return {
        "first": first.title(),
        "last": last.title(),
        "full": f"{first} {last}".title(),
        "given": given.title(),
        "familiar": f"{given} {last}".title(),
        "surnamed": (
            f"{first} {last}".title()
            if last.endswith(SURNAME_SUFFIXES)
            else f"{given} {last}".title()
        ),
        "thing": non_person.title(),
        "things": f"{random_word(NON_PERSON_SUFFIXES)} {non_person}".title(),
        "shout": random_word().upper(),
        "email": f"{first}.{last}{random_digits(rng.randint(0, 2))}@{random_word()}.example",
        "world": f"+1 ({area_code}) {local_number}",
        "local": rng.choice(
            [f"({area_code}) {local_number}", f"{area_code}-{local_number}"]
        ),
        "tail": local_number,
        "card": card,
        "typo": card_prefix + str((int(card[-1]) + 1) % 10),
        "secret": "".join(rng.choices(alphabet, k=rng.choice([20, 32, 40])))
        + random_digits(1),
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "year": str(rng.randint(1900, 2030)),
        "small": random_digits(rng.randint(1, 3)),
        "version": f"{random_digits(1)}.{random_digits(1)}",
    }
