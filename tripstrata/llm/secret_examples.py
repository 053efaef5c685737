"""Synthetic labelled findings for bootstrapping a scanner when no reviewed findings exist yet.

Every value is randomly generated to resemble either a credential or a common false positive.
None of them is a real secret.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripstrata.llm.secret_scan import Finding, SecretScanner, build_corpus_dictionary

_HEX = "0123456789abcdef"
_UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Published access key formats as (prefix, alphabet, length of the random part).
_KEY_FORMATS = (
    ("AKIA", _UPPERCASE_ALPHANUMERIC, 16),
    ("ASIA", _UPPERCASE_ALPHANUMERIC, 16),
    ("AIza", _BASE62 + "-_", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("sk_live_", _BASE62, 24),
    ("sk-", _BASE62, 48),
    ("xoxb-", _BASE62 + "-", 44),
)

# Variable names that precede secrets, harmless random values and ordinary settings.
_SECRET_NAMES = (
    "password passwd db_password secret client_secret token auth_token api_key".split()
)
_DIGEST_NAMES = (
    "commit revision sha256 md5 checksum etag integrity id request_id uuid".split()
)
_SETTING_NAMES = "name title author host file date class version note".split()
_ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ('"{}": "', '",'),
    ("{}='", "'"),
)

_PLACEHOLDERS = (
    "your_{}_here",
    "<insert-{}>",
    "${{{}}}",
    "os.environ[{}]",
    "example-{}",
    "my_{}",
)
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "src/client.js",
    "",
)
_SAMPLE_PATHS = ("tests/fixtures/users.json", "docs/example.md", "test/login_test.py")


def train_baseline_scanner(documents: DataFrame) -> SecretScanner:
    """Train a scanner on synthetic findings only, using a dictionary built from `documents`."""
    dictionary = build_corpus_dictionary(documents)
    return SecretScanner.train(
        generate_synthetic_findings(documents.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], num_findings: int = 4_000
) -> DataFrame:
    """Generate class-balanced findings labelled with `is_secret`, using words from `dictionary`.

    The output is deterministic for a given dictionary.
    """
    generator = _FindingGenerator(dictionary)
    rows = [
        {**make_finding()._asdict(), "is_secret": is_secret}
        for _ in range(num_findings // 2)
        for make_finding, is_secret in (
            (generator.secret, True),
            (generator.false_alarm, False),
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _FindingGenerator:
    def __init__(self, dictionary: Sequence[str]) -> None:
        self.dictionary = dictionary
        self.random = random.Random(0)

    def secret(self) -> Finding:
        choice = self.random.choice
        match choice(
            ("key", "key", "random", "random", "random", "password", "url", "block")
        ):
            case "key":
                prefix, alphabet, length = choice(_KEY_FORMATS)
                # Oversample keys without digits: they are rare, but hardest to tell from words.
                alphabet = choice(
                    (alphabet, alphabet, alphabet.replace(string.digits, ""))
                )
                return self._place(
                    prefix + self._draw(alphabet, length), choice((_SECRET_NAMES, ()))
                )
            case "random":
                value = self._draw(
                    choice((_HEX, _BASE62, _BASE64)), self.random.randint(10, 48)
                )
                return self._place(
                    choice((value, value, self._digest())), _SECRET_NAMES
                )
            case "password":
                return self._place(self._password(), _SECRET_NAMES, _PRODUCTION_PATHS)
            case "url":
                value = choice((self._password(), self._draw(_BASE62, 16)))
                scheme, user, host = self._words(3)
                return Finding(
                    choice(_PRODUCTION_PATHS), f"{scheme}://{user}:", value, f"@{host}"
                )
        body = "\n".join(
            self._draw(_BASE64, 64) for _ in range(self.random.randint(1, 6))
        )
        return Finding(
            choice(_PRODUCTION_PATHS), "PRIVATE KEY-----\n", body, "\n-----END"
        )

    def false_alarm(self) -> Finding:
        choice = self.random.choice
        match choice(
            (
                "digest",
                "digest",
                "number",
                "placeholder",
                "sample",
                "name",
                "name",
                "word",
            )
        ):
            case "digest":
                return self._place(
                    self._digest(), choice((_DIGEST_NAMES, _DIGEST_NAMES, ()))
                )
            case "number":
                groups = [
                    self._draw(string.digits, 4)
                    for _ in range(self.random.randint(2, 5))
                ]
                return self._place(
                    choice(("", "-")).join(groups), choice((_SETTING_NAMES, ()))
                )
            case "placeholder":
                placeholder = choice(_PLACEHOLDERS).format(choice(_SECRET_NAMES))
                masked = choice("x*0") * self.random.randint(8, 32)
                return self._place(
                    choice((placeholder, placeholder.upper(), masked)), _SECRET_NAMES
                )
            case "sample":
                return self._place(self._password(), _SECRET_NAMES, _SAMPLE_PATHS)
            case "name":
                case_func = choice((str.upper, str.title, str.lower))
                separator = choice(("", "", "_", "-", "/"))
                value = separator.join(
                    map(case_func, self._words(self.random.randint(2, 4)))
                )
                return self._place(value, choice((_SETTING_NAMES, (), ())))
        # Generate a word that is partly or entirely missing from the dictionary.
        word = choice(("", *self._words(2))) + self._draw(
            "aeiouhnrst", self.random.randint(4, 16)
        )
        return self._place(choice((word, word.upper())), choice((_SETTING_NAMES, ())))

    def _place(
        self,
        value: str,
        names: Sequence[str],
        paths: Sequence[str] = _PRODUCTION_PATHS + _SAMPLE_PATHS,
    ) -> Finding:
        """Surround `value` with random context, assigning it to one of `names` if any are given."""
        choice = self.random.choice
        prefix, suffix = choice(_ASSIGNMENT_TEMPLATES) if names else ("", "")
        before = " ".join([*self._words(3), prefix.format(choice(names or [""]))])
        return Finding(
            choice(paths), before, value, " ".join([suffix, *self._words(2)])
        )

    def _digest(self) -> str:
        hex_digest = self._draw(_HEX, self.random.choice((16, 32, 40, 64)))
        random_uuid = str(uuid.UUID(int=self.random.getrandbits(128)))
        return self.random.choice((hex_digest, hex_digest, random_uuid))

    def _password(self) -> str:
        word = self.random.choice((str.title, str.lower))(*self._words(1))
        digits = self._draw(string.digits, self.random.randint(2, 4))
        return word + digits + self.random.choice(("", "!", "#"))

    def _draw(self, alphabet: str, length: int) -> str:
        return "".join(self.random.choices(alphabet, k=length))

    def _words(self, count: int) -> list[str]:
        return self.random.choices(self.dictionary, k=count)
