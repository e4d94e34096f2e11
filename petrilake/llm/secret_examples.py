"""Synthetic labelled findings to train the secret classifier until reviewed findings are available.

Values are randomly generated to resemble credentials or common false positives. None is real.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Collection
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from petrilake.llm.secret_features import Dictionary

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits

# Publicly documented formats of well-known keys: (prefix, alphabet, length after the prefix).
_KEY_FORMATS = [
    ("AKIA", ascii_uppercase + digits, 16),
    ("ASIA", ascii_uppercase + digits, 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC, 40),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("AIza", _ALPHANUMERIC + "_-", 35),
]

# Prefixes of a JSON Web Token's header, payload and signature.
_WEB_TOKEN_PARTS = ("eyJh", "eyJ", "")

# Typical variable names for credentials and for non-secret values.
_SECRET_NAMES = (
    "password passwd pwd secret token api_key apikey accessToken auth_token client_secret "
    "secret_key private_key db_password credential passphrase"
).split()
_PASSWORD_NAMES = "password passwd pwd db_password passphrase secret".split()
_HARMLESS_NAMES = (
    "commit revision sha checksum digest hash etag integrity id uuid request_id trace build "
    "version order serial name class title file"
).split()

_PLACEHOLDERS = (
    "your_api_key_here YOUR_TOKEN_HERE changeme xxxxxxxxxxxxxxxx ************ ${API_TOKEN} "
    "$DB_PASSWORD {{secret}} os.environ.get settings.SECRET_KEY 0123456789abcdef [REDACTED] "
    "undefined required"
).split()

# Literals, type names and punctuation that follow a name in code or config but are not credentials.
_KEYWORDS = (
    "true false True False null None nil yes no str string int 0 1 { [ | - ***".split()
)

# Real credentials are more likely in live paths, and dummy values in sample paths.
_LIVE_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/secrets.json",
    "app/settings.py",
]
_SAMPLE_PATHS = [
    "tests/fixtures/sample.json",
    "docs/example.md",
    "yarn.lock",
    "vendor/min.js",
]
_NEUTRAL_PATHS = ["", "web", "src/main.py", "notes.txt"]


class _FindingGenerator:
    def __init__(self, words: Collection[str], seed: int) -> None:
        self._words = Dictionary.of(words) or _HARMLESS_NAMES
        self._random = Random(seed)

    def _pick(self, *options: str) -> str:
        return self._random.choice(options)

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _some_words(self, count: int) -> list[str]:
        return self._random.choices(self._words, k=count)

    def _random_value(self) -> str:
        encoded = base64.b64encode(
            self._random.randbytes(self._random.randint(15, 48))
        ).decode()
        return self._pick(
            self._drawn(_HEX, 12, 64), self._drawn(_ALPHANUMERIC, 16, 48), encoded
        )

    def _password(self) -> str:
        word_password = self._some_words(1)[0].title() + self._drawn(
            digits + "!#$", 5, 7
        )
        return self._pick(self._drawn(_ALPHANUMERIC + "!#$%*", 8, 20), word_password)

    def _short_password(self) -> str:
        word_password = self._some_words(1)[0][:5] + self._drawn(digits, 1, 2)
        return self._pick(
            self._drawn(_ALPHANUMERIC + digits + "!#$%*", 4, 7), word_password
        )

    def _phrase(self) -> str:
        """Generate a phrase of corpus words, or of random words that simulate another language."""
        words = self._some_words(self._random.randint(2, 7))
        random_words = [self._drawn(ascii_lowercase, 2, 8) for _ in words]
        return self._pick(" ".join(words), " ".join(random_words))

    def _compound(self) -> str:
        words = self._some_words(self._random.randint(2, 5))
        joined = self._pick("", "", "_", "-", "/", ".").join(words)
        return self._pick(
            joined, joined.upper(), words[0] + "".join(map(str.title, words[1:]))
        )

    def _assigned(self, names: list[str], value: str) -> tuple[str, str, str]:
        quotes = ['"', "'"] if " " in value else ["", '"', "'"]
        name = self._pick(*names)
        quote = self._pick(*quotes)
        return (
            self._pick(name, name.upper()) + self._pick("=", " = ", ": ") + quote,
            value,
            quote,
        )

    def _secret(self) -> tuple[str, str, str]:
        prefix, alphabet, length = self._random.choice(_KEY_FORMATS)
        api_key = prefix + self._drawn(alphabet, length, length)
        jwt = ".".join(
            part_prefix + self._drawn(_ALPHANUMERIC, 24, 60)
            for part_prefix in _WEB_TOKEN_PARTS
        )
        pem_body = "\n".join(
            self._drawn(_ALPHANUMERIC + "+/", 64, 64) for _ in range(length // 8)
        )
        scheme = self._pick("postgres", "mysql", "mongodb", "redis", "amqp", "https")
        url_prefix = f"{scheme}://{self._pick('', *self._some_words(3))}:"
        example_weights = {
            ("", api_key, ""): 5,
            self._assigned(_SECRET_NAMES + _HARMLESS_NAMES, api_key): 2,
            self._assigned(_SECRET_NAMES, self._random_value()): 8,
            self._assigned(_SECRET_NAMES, self._password()): 3,
            self._assigned(_SECRET_NAMES, self._short_password()): 3,
            self._assigned(_PASSWORD_NAMES, self._phrase()): 2,
            ("Authorization: Bearer ", self._pick(jwt, self._random_value()), ""): 1,
            ("", jwt, ""): 1,
            (url_prefix, self._password(), "@db.example.com"): 1,
            (url_prefix, self._short_password(), "@db.example.com"): 1,
            ("PRIVATE KEY-----\n", pem_body, "\n-----END"): 1,
        }
        return self._random.choices(
            list(example_weights), list(example_weights.values())
        )[0]

    def _false_alarm(self) -> tuple[str, str, str]:
        random_uuid = str(uuid.UUID(int=self._random.getrandbits(128), version=4))
        identifier = self._pick(self._drawn(digits, 12, 20), random_uuid)
        word_value = self._pick(self._compound(), *self._some_words(1))
        keyword = self._pick(*_KEYWORDS)
        # In a nested assignment, only the inner value can be the credential.
        assignment_prefix = self._pick(*_SECRET_NAMES, *_HARMLESS_NAMES) + self._pick(
            ":", "="
        )
        nested_assignment = assignment_prefix + self._pick("", self._password())
        url_suffix = self._pick("com/", "org/") + self._phrase().replace(
            " ", self._pick("/", "-")
        )
        short_value = self._pick(
            self._drawn(digits, 1, 7), self._short_password(), keyword
        )
        example_weights = {
            ("", self._compound(), ""): 4,
            (f"https://{self._some_words(1)[0]}.", url_suffix, ""): 2,
            ("", identifier, ""): 3,
            ("", self._drawn(_HEX, 32, 64), ""): 1,
            (self._pick(*_HARMLESS_NAMES) + " ", self._random_value(), ""): 1,
            self._assigned(
                _HARMLESS_NAMES, self._pick(self._random_value(), identifier)
            ): 5,
            self._assigned(_SECRET_NAMES, self._pick(*_PLACEHOLDERS)): 2,
            self._assigned(self._some_words(3), word_value): 3,
            self._assigned(_SECRET_NAMES, keyword): 1,
            (f"{self._some_words(1)[0]}: ", nested_assignment, ""): 2,
            self._assigned(_HARMLESS_NAMES + self._some_words(20), short_value): 2,
            self._assigned(_HARMLESS_NAMES + self._some_words(20), self._phrase()): 2,
        }
        return self._random.choices(
            list(example_weights), list(example_weights.values())
        )[0]

    def finding(self, is_secret: bool) -> dict:
        prefix, value, suffix = self._secret() if is_secret else self._false_alarm()
        likely_paths = _LIVE_PATHS if is_secret else _SAMPLE_PATHS
        return {
            "path": self._pick(
                *_NEUTRAL_PATHS * 3, *_LIVE_PATHS, *_SAMPLE_PATHS, *likely_paths * 2
            ),
            "before": " ".join([*self._some_words(3), prefix]),
            "value": value,
            "after": " ".join([suffix, *self._some_words(3)]),
            "is_secret": is_secret,
        }


def generate_synthetic_findings(
    spark: SparkSession, words: Collection[str], count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate a balanced set of secrets and false positives, with corpus ``words`` as context."""
    generator = _FindingGenerator(words, seed)
    findings = [generator.finding(is_secret=i % 2 == 0) for i in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(findings))
