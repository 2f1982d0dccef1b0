"""Synthetic files with labelled secrets for training the tagger. All values are random."""

from __future__ import annotations

import random
import string
import uuid
from typing import NamedTuple

from tallyhouse.llm.secret_features import (
    NON_SECRET_KEYWORDS,
    KEY_PREFIXES,
    SECRET_KEYWORDS,
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
_SYLLABLES = (
    "a an ba con de é en er for gi in ing ka la ment mo ñ on pre re sch st te tion ü"
).split()
_COMMON_WORDS = (
    "the a is was of to and for with your my this in use set new not".split()
)
# Format strings for key-value assignments.
_ASSIGNMENT_TEMPLATES = (
    '{}="{}"',
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}';",
    "--{} {}",
)
_SENTENCE_TEMPLATES = ("the {} is {}", "my {} was {}", "{} {}")
_SECRET_MARKER = "\0"


class Example(NamedTuple):
    """A text and the spans of its secrets, as end-exclusive code point offsets."""

    text: str
    spans: list[tuple[int, int]]


class _ExampleGenerator(random.Random):
    """Generates file fragments, with each secret delimited by ``_SECRET_MARKER`` on both sides."""

    def noise(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        return "".join(
            self.choices(_SYLLABLES, k=self.choice([1, 2, 2, 3, 3, 4, 5, 7, 10, 14]))
        )

    def prose(self) -> str:
        word_pools = (
            _COMMON_WORDS,
            _COMMON_WORDS,
            SECRET_KEYWORDS,
            *([self.word()] for _ in range(6)),
        )
        words = [
            self.choice(self.choice(word_pools)) for _ in range(self.randint(2, 9))
        ]
        apply_case = self.choice(
            [str, str, str.capitalize, str.capitalize, str.title, str.upper]
        )
        separator = self.choice([" "] * 6 + [", ", "!! ", "### ", ".*** "])
        return apply_case(separator.join(words)) + self.choice(["", ".", ".", ":", "?"])

    def name(self, keywords: list[str]) -> str:
        prefix = self.choice(["", "", "api_", "db_", "client-", f"{self.word()}_"])
        name = prefix + self.choice(keywords)
        return self.choice([str, str, str.upper, str.title])(name)

    def issued_key(self) -> str:
        prefix = self.choice(KEY_PREFIXES)
        if prefix.isupper():
            return prefix + self.noise(string.ascii_uppercase + string.digits, 16, 16)
        if prefix == "eyJ":
            return prefix + ".".join(
                self.noise(_BASE62 + "-_", 16, 60) for _ in range(3)
            )
        return prefix + self.noise(self.choice([_BASE62, _BASE62 + "-_"]), 20, 60)

    def password(self) -> str:
        weak_password = self.choice([str, str.title])(self.word()) + self.noise(
            string.digits, 1, 4
        )
        alphabet = self.choice(
            [_BASE62, _BASE64, _BASE62 + "!#$%&*", _HEX, _BASE62.lower()]
        )
        weak_password += self.choice(["", "!"])
        return self.choice([weak_password, *[self.noise(alphabet, 10, 44)] * 2])

    def harmless_value(self) -> str:
        words = [self.word() for _ in range(3)]
        number = self.noise(string.digits, 1, 4)
        return self.choice(
            [
                str(uuid.UUID(int=self.getrandbits(128))),
                self.noise(string.digits, 1, 20),
                ".".join(str(self.randrange(256)) for _ in range(self.randint(2, 4))),
                f"+1 ({self.randint(200, 999)}) 555-{self.randint(1000, 9999)}",
                f"{self.randint(1990, 2030)}-0{self.randint(1, 9)}-1{number[0]}T10:30:00Z",
                f"{words[0]}.{number}@{words[1]}{number[0]}.example.com",
                f"https://{words[0]}.example.org{self.choice(['', ':8080'])}/{words[1]}/{number}",
                f"/{words[0]}/{words[1].title()}/{words[2]}_{number}.txt",
                words[0]
                + words[1].title()
                + words[2].title()
                + self.choice(["", number, "()"]),
                self.choice([str, str.upper])("_".join(words)),
                words[0] + number,
            ]
        )

    def harmless(self) -> str:
        placeholder = self.choice(
            "None null true xxxx ******** $VALUE getenv()".split()
        )
        return self.choice(
            [
                self.harmless_value(),
                self.harmless_value() + self.choice([".", "!!", "###"]),
                self.choice(_ASSIGNMENT_TEMPLATES).format(
                    self.word(), self.harmless_value()
                ),
                self.choice(_ASSIGNMENT_TEMPLATES).format(
                    self.name(SECRET_KEYWORDS), placeholder
                ),
                self.choice(_ASSIGNMENT_TEMPLATES + _SENTENCE_TEMPLATES).format(
                    self.name(NON_SECRET_KEYWORDS),
                    self.choice([self.noise(_HEX, 7, 64), self.harmless_value()]),
                ),
            ]
        )

    def leak(self) -> str:
        pem_lines = [self.noise(_BASE64, 64, 64) for _ in range(self.randint(1, 5))]
        pem_label = self.choice(["", "RSA ", "EC "]) + "PRIVATE KEY-----"
        keyword_template = self.choice(
            _ASSIGNMENT_TEMPLATES + _SENTENCE_TEMPLATES
        ).format(self.name(SECRET_KEYWORDS), "{}")
        template, secret = self.choice(
            [
                ("{}", self.issued_key()),
                ("{}", self.noise(_BASE62, 32, 64)),
                (
                    self.choice(_ASSIGNMENT_TEMPLATES).format(self.word(), "{}"),
                    self.issued_key(),
                ),
                (keyword_template, self.issued_key()),
                *[(keyword_template, self.password())] * 4,
                (
                    f"Authorization: {self.choice(['Bearer', 'Basic'])} {{}}",
                    self.noise(_BASE62, 16, 60),
                ),
                (
                    f"{self.word()}://{self.word()}:{{}}@{self.word()}.example.com",
                    self.password(),
                ),
                (
                    f"-----BEGIN {pem_label}\n{{}}\n-----END {pem_label}",
                    "\n".join([*pem_lines, self.noise(_BASE64, 8, 64)]),
                ),
            ]
        )
        return template.format(_SECRET_MARKER + secret + _SECRET_MARKER)

    def example(self) -> Example:
        weights = self.choice([(8, 1, 1), (2, 2, 1), (0, 2, 1)])
        generators = self.choices(
            [self.prose, self.harmless, self.leak], weights, k=self.randint(1, 6)
        )
        marked_text = "".join(
            generate() + self.choice(" \n") for generate in generators
        ).rstrip()
        text, spans = "", []
        for index, part in enumerate(marked_text.split(_SECRET_MARKER)):
            if index % 2:
                spans.append((len(text), len(text) + len(part)))
            text += part
        return Example(text, spans)


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate short files of prose, config and code that contain secrets and hard negatives."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]
