"""Synthetic training data for bootstrapping a secret filter until manually labelled findings are available.

Each value is randomly generated to mimic a public credential format, a human-chosen password, or a
non-secret string that resembles either.
"""

from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from backhaul.llm.frames import create_literal_table
from backhaul.llm.secret_scan import CONTEXT_CHARACTERS, DICTIONARY

_HEX = digits + "abcdef"
_BASE32 = ascii_uppercase + "234567"
_BASE62 = ascii_letters + digits
# (prefix, alphabet, suffix length) of tokens that are secrets in any context.
_PROVIDER_TOKEN_FORMATS = (
    ("AKIA", _BASE32, 16),
    ("ASIA", _BASE32, 16),
    ("AIza", _BASE62 + "-_", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("xoxb-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("eyJ", _BASE62 + "-_.", 140),
    ("-----BEGIN PRIVATE KEY-----\n", _BASE62 + "+/", 300),
)
_CREDENTIAL_NAMES = (
    "password",
    "db_password",
    "passwd",
    "token",
    "auth_token",
    "api_key",
    "secret",
    "client_secret",
)
_NON_SECRET_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "id",
    "request_id",
    "revision",
    "order",
    "integrity",
)
_PASSWORD_NAMES = (
    "password",
    "db_password",
    "passwd",
    "pwd",
    "smtp_pass",
    "passphrase",
)
_PLAIN_KEY_NAMES = ("key", "sort_key", "primary_key", "token")
# (prefix, suffix) around a value. The prefix is formatted with the variable name.
_ASSIGNMENT_TEMPLATES = (
    *(
        ("{}=", ""),
        ("{}: ", ""),
        ('{} = "', '"'),
        ("{} = '", "'"),
        ('"{}": "', '",'),
        ("{} ", ""),
    ),
    *(
        ('{}    = "', '"'),
        ('{} := "', '"'),
        ("'{}' => '", "',"),
        ("<{}>", "</value>"),
        ("--{} ", ""),
    ),
)
_URL_CONTEXT = ("mysql://app:", "@db.example/shop")
_LEETSPEAK_TABLE = str.maketrans("aeios", "@310$")
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "src/client.js",
    "notes.txt",
    "crawl",
    None,
)
_SAMPLE_PATHS = (
    "tests/fixtures/login.json",
    "docs/setup.md",
    "examples/basic.py",
    "README.md",
    "package-lock.json",
)


def generate_training_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate (candidate, path, before, after, is_secret) rows, 40% of which are secrets."""
    generator = _ExampleGenerator(seed)
    rows = [generator.finding(is_secret=index % 5 < 2) for index in range(count)]
    return create_literal_table(
        spark,
        rows,
        "candidate string, path string, before string, after string, is_secret boolean",
    )


class _ExampleGenerator(Random):
    def finding(self, is_secret: bool) -> tuple:
        candidate, names = self._secret() if is_secret else self._look_alike()
        templates = (
            (*_ASSIGNMENT_TEMPLATES, _URL_CONTEXT)
            if "password" in names
            else _ASSIGNMENT_TEMPLATES
        )
        prefix, suffix = self.choice(templates) if names else ("", "")
        name = self.choice((str.lower, str.lower, str.upper))(
            self.choice(names or ("",))
        )
        path = self.choice(
            _SAMPLE_PATHS
            if self.random() < (0.1 if is_secret else 0.3)
            else _PRODUCTION_PATHS
        )
        before = f"{self._prose()} {prefix.format(name)}"
        after = f"{suffix} {self._prose()}"
        return (
            candidate,
            path,
            before[-CONTEXT_CHARACTERS:],
            after[:CONTEXT_CHARACTERS],
            is_secret,
        )

    def _secret(self) -> tuple[str, tuple[str, ...]]:
        """Return a random secret and the variable names it can be assigned to (empty if it appears in prose)."""
        prefix, alphabet, length = self.choice(_PROVIDER_TOKEN_FORMATS)
        return self.choice(
            [
                (
                    prefix + self._text(alphabet, length),
                    self.choice((_CREDENTIAL_NAMES, (), ())),
                ),
                (prefix + self._text(alphabet, length), ()),
                (self._hex(self.randint(12, 64)), _CREDENTIAL_NAMES),
                (self._text(_BASE62 + "+/", self.randint(16, 64)), _CREDENTIAL_NAMES),
                (
                    self._text(_BASE62 + "!#$%&*@", self.randint(8, 20)),
                    _CREDENTIAL_NAMES,
                ),
                (self._password(), _PASSWORD_NAMES),
                (self._password(), _PASSWORD_NAMES),
                (
                    self._password() + self._text(digits, 2) + self.choice("!#$"),
                    _CREDENTIAL_NAMES,
                ),
            ]
        )

    def _look_alike(self) -> tuple[str, tuple[str, ...]]:
        words = self.choices(DICTIONARY, k=self.randint(2, 5))
        apply_case = self.choice((str.lower, str.upper, str.capitalize))
        non_secret_names = self.choice((_NON_SECRET_NAMES, ()))
        credential_names = self.choice((_CREDENTIAL_NAMES, ()))
        return self.choice(
            [
                (self._hex(self.choice((16, 24, 32, 40, 64))), non_secret_names),
                (
                    "-".join(self._text(_HEX, length) for length in (8, 4, 4, 4, 12)),
                    non_secret_names,
                ),
                (self._text(digits, self.randint(16, 22)), non_secret_names),
                (self._text(_BASE62 + "+/", self.randint(22, 88)), _NON_SECRET_NAMES),
                (apply_case(self._syllables(self.randint(7, 14))), ()),
                (
                    apply_case(self.choice("_-/").join(words))
                    + self.choice(("", "", "2", "_v1", "123")),
                    credential_names,
                ),
                (words[0] + "".join(map(str.capitalize, words[1:])), credential_names),
                (
                    self.choice(("<{}>", "${{{}}}", "your_{}_here", "{}()")).format(
                        "_".join(words)
                    ),
                    _CREDENTIAL_NAMES,
                ),
                (self.choice("x*0X") * self.randint(6, 32), _CREDENTIAL_NAMES),
                (
                    self.choice(("{}.{}", "{}.{}(", "{}[", "{}({})", "${}_{}")).format(
                        *words
                    ),
                    _CREDENTIAL_NAMES,
                ),
                (apply_case(" ".join(words[: self.randint(1, 4)])), _PASSWORD_NAMES),
                (
                    apply_case(self._syllables(self.randint(2, 4), most_consonants=2)),
                    _PLAIN_KEY_NAMES,
                ),
            ]
        )

    def _password(self) -> str:
        """Generate a word-based password with the capitals, digits and symbols users add to meet complexity rules."""
        num_words = self.choice((1, 1, 1, 2, 4))
        is_common = self.random() < 0.25
        words = [
            self._syllables(self.randint(2, 3), most_consonants=2)
            for _ in range(num_words)
        ]
        cased_words = map(
            self.choice((str.lower, str.capitalize)),
            [self.choice(DICTIONARY)] if is_common else words,
        )
        stem = self.choice(("", "", "-", "_", " ")).join(cased_words)
        stem = (
            stem[0] + stem[1:].translate(_LEETSPEAK_TABLE)
            if self.random() < 0.2
            else stem
        )
        numeric_suffix = self.choice(
            (
                str(self.randint(1960, 2030)),
                "123",
                str(self.randrange(100)),
                "1" * is_common,
            )
        )
        return stem + numeric_suffix + self.choice(("", "", "!", "#", "$", "?"))

    def _text(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def _hex(self, length: int) -> str:
        return self._text(self.choice((_HEX, _HEX, _HEX.upper())), length)

    def _syllables(self, count: int, most_consonants: int = 3) -> str:
        onsets = (
            self._text("bcdfghklmnprstw", self.randint(0, most_consonants))
            for _ in range(count)
        )
        return "".join(onset + self.choice("aeiou") for onset in onsets)

    def _prose(self) -> str:
        return " ".join(
            self.choice((self.choice(DICTIONARY), self._syllables(2)))
            for _ in range(self.randint(0, 8))
        )
