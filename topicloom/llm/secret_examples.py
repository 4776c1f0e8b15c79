"""Synthetic labelled findings for bootstrapping the secret scanner until hand-labelled data is available.

All values are randomly generated; none is or ever was a real credential.
"""

import json
import random
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from topicloom.llm.secret_scan import (
    BENIGN_WORDS,
    MASK,
    PASSWORD_WORDS,
    PLACEHOLDER_WORDS,
    SECRET_WORDS,
)

_FINDINGS_SCHEMA = "array<struct<candidate: string, before: string, after: string, path: string, is_secret: boolean>>"
_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
# API key formats as (service prefix, alphabet, length after the prefix).
_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", _BASE62, 36),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 48),
    ("AIza", _BASE62 + "_-", 35),
    ("", _BASE62 + "+/", 40),
    ("", _BASE62 + "+/", 64),
    ("", _BASE62, 32),
)
_CONFIG_FILES = (".env", "config/production.yml", "deploy/settings.py")
_SAMPLE_FILES = ("tests/fixtures.py", "docs/readme.md", "examples/client.js")
_OTHER_FILES = ("", "web", "src/main.py", "notes.txt")
_SCHEMES = ("https", "ftp", "postgres", "mysql", "mongodb", "redis", "amqp")
_PLACEHOLDERS = (
    "password",
    "pass",
    "secret",
    "<password>",
    "$PASSWORD",
    "${DB_PASS}",
    "****",
    MASK,
)
_CONFIG_VALUES = (
    "None",
    "null",
    "true",
    "False",
    "required",
    "{",
    "[]",
    "os.environ[",
    "self.value",
    "getpass()",
)
_ASSIGNMENT_SEPARATORS = (' = "', "='", ": ", '": "', "=", " ", ' "')

# (text before, candidate, text after, is_secret)
_ExampleInContext = tuple[str, str, str, bool]


def generate_seed_findings(
    spark: SparkSession,
    dictionary: Sequence[str] = (),
    count: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Generate ``candidate, before, after, path, is_secret`` rows, with context words sampled from ``dictionary``."""
    generator = _ExampleGenerator(
        random.Random(seed), [*dictionary] or PLACEHOLDER_WORDS
    )
    # Unlike a list of rows, a single JSON literal does not start Python workers on the executors.
    findings_json = lit(json.dumps([generator.finding() for _ in range(count)]))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(findings_json, _FINDINGS_SCHEMA))
    )


class _ExampleGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self.rng, self.words = rng, words

    def finding(self) -> dict:
        generators = [
            self._in_prose,
            self._in_assignment,
            self._in_url,
            self._in_key_file,
        ]
        (generate_example,) = self.rng.choices(generators, [15, 6, 2, 0.5])
        before, candidate, after, is_secret = generate_example()
        likely_paths = _CONFIG_FILES if is_secret else _SAMPLE_FILES
        return {
            "candidate": candidate,
            "before": self._in_any_case(f"{self._prose(' ')} {before}")[-32:],
            "after": f"{after} {self._prose(' ')}"[:32],
            "path": self.rng.choice(
                [*likely_paths, *_CONFIG_FILES, *_SAMPLE_FILES, *_OTHER_FILES * 3]
            ),
            "is_secret": is_secret,
        }

    def _in_prose(self) -> _ExampleInContext:
        # Each option is (value generator, keywords that may precede the value, label).
        generate_value, keywords, is_secret = self.rng.choice(
            [
                (self._key, SECRET_WORDS, True),
                (self._key, [], True),
                (self._web_token, self.rng.choice([SECRET_WORDS, []]), True),
                (self._hex, SECRET_WORDS, True),
                (self._uuid, SECRET_WORDS, True),
                (self._password, PASSWORD_WORDS, True),
                (self._hex, BENIGN_WORDS, False),
                (self._hex, [], False),
                (self._uuid, self.rng.choice([BENIGN_WORDS, []]), False),
                (self._key, BENIGN_WORDS, False),
                (self._number, [], False),
                (self._placeholder, SECRET_WORDS, False),
                (self._identifier, SECRET_WORDS, False),
                (self._identifier, [], False),
                (self._long_word, [], False),
            ]
        )
        prefix = (
            self.rng.choice(keywords) + self.rng.choice(_ASSIGNMENT_SEPARATORS)
            if keywords
            else ""
        )
        return prefix, generate_value(), "", is_secret

    def _in_assignment(self) -> _ExampleInContext:
        word = self.rng.choice(
            [*self.rng.choices(self.words, k=20), *PLACEHOLDER_WORDS]
        )
        size = self.rng.randint(1, 4)
        weak_password = self.rng.choice(
            [word, self._drawn(string.ascii_lowercase, self.rng.randint(3, 8))]
        )
        value, keywords, is_secret = self.rng.choice(
            [
                (
                    weak_password + self._drawn(string.digits, size),
                    PASSWORD_WORDS,
                    True,
                ),
                (self._drawn(_BASE62, self.rng.randint(8, 15)), SECRET_WORDS, True),
                (
                    self._drawn(
                        _BASE62[self.rng.choice([0, 26]) :] + "!@#$%^&*(-_=+)",
                        12 * size,
                    ),
                    SECRET_WORDS,
                    True,
                ),
                (
                    self.rng.choice([word, word.title(), self._prose(" ")]),
                    SECRET_WORDS,
                    False,
                ),
                (
                    self.rng.choice([*_CONFIG_VALUES, *_PLACEHOLDERS]),
                    SECRET_WORDS,
                    False,
                ),
                (self._drawn(string.digits, size), ["key", "tokens", "auth"], False),
            ]
        )
        name = self.rng.choice(keywords) + self.rng.choice(["", "", "", f"_{word}"])
        return (
            name
            + self.rng.choice(
                [sep for sep in _ASSIGNMENT_SEPARATORS if sep.strip(' "')]
            ),
            value,
            "",
            is_secret,
        )

    def _in_url(self) -> _ExampleInContext:
        is_secret = self.rng.random() < 0.5
        value = (
            self._drawn(_BASE62 + "!$%*-_", self.rng.randint(6, 24))
            if is_secret
            else self.rng.choice(_PLACEHOLDERS)
        )
        user, host = self.rng.choices(self.words, k=2)
        return (
            f"{self.rng.choice(_SCHEMES)}://{user}:",
            value,
            f"@{host}.example/",
            is_secret,
        )

    def _in_key_file(self) -> _ExampleInContext:
        pem_label = (
            self.rng.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY-----"
        )
        line_lengths = [64] * self.rng.randint(1, 6) + [4 * self.rng.randint(1, 16)]
        body = "\n".join(self._drawn(_BASE62 + "+/", length) for length in line_lengths)
        return f"-----BEGIN {pem_label}\n", body, f"\n-----END {pem_label}", True

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.rng.choices(alphabet, k=length))

    def _in_any_case(self, text: str) -> str:
        return text.upper() if self.rng.random() < 0.2 else text

    def _prose(self, separator: str) -> str:
        return separator.join(self.rng.choices(self.words, k=self.rng.randint(3, 6)))

    def _key(self) -> str:
        prefix, alphabet, length = self.rng.choice(_KEY_FORMATS)
        return prefix + self._drawn(alphabet, length)

    def _web_token(self) -> str:
        lengths = 33, self.rng.randint(20, 200), 43
        return "eyJ" + ".".join(
            self._drawn(_BASE62 + "_-", length) for length in lengths
        )

    def _hex(self) -> str:
        return self._in_any_case(self._drawn(_HEX, self.rng.choice([16, 32, 40, 64])))

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self.rng.getrandbits(128), version=4))

    def _password(self) -> str:
        return self._drawn(_BASE62 + "!#$%&*@", self.rng.randint(8, 24))

    def _number(self) -> str:
        return self._drawn(string.digits, self.rng.randint(16, 24))

    def _placeholder(self) -> str:
        filler = self.rng.choice("xX0*-") * self.rng.randint(8, 40)
        return self.rng.choice(
            [filler, "[SECRET]", "<redacted>", "changeme", f"${{{self._identifier()}}}"]
        )

    def _identifier(self) -> str:
        words = self.rng.choices(
            self.rng.choice([PLACEHOLDER_WORDS, BENIGN_WORDS]), k=self.rng.randint(3, 5)
        )
        separator = self.rng.choice(["_", "-", "/", ""])
        return self._in_any_case(
            separator.join(words if separator else map(str.title, words))
        )

    def _long_word(self) -> str:
        return self.rng.choice([str.lower, str.title, str.upper])(self._prose(""))
