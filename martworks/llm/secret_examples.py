"""Synthetic labelled training examples for the secret tagger.

Real credentials cannot be published, so the tagger is trained on random ones in common formats. They are inserted
into config files, code and excerpts of ordinary text, alongside similar-looking non-secrets as hard negatives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

Example = tuple[str, list[tuple[int, int]]]

# In the templates below, {name:n} and {name:n-m} expand to n (or n to m) random characters from the named alphabet.
ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "low": string.ascii_lowercase,
    "up": string.ascii_uppercase,
    "accented": string.ascii_lowercase + "äéèñóüß",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "BASE36": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "dash": "-",
    "equals": "=",
    "mark": string.punctuation,
}
STANDALONE_SECRET_TEMPLATES = """
    AKIA{base32:16} ASIA{BASE36:16} ghp_{base62:36} glpat-{url64:20} sk_live_{base62:24} sk-{base62:48} hf_{base62:34}
    xoxb-{digit:12}-{digit:13}-{base62:24} AIza{url64:35} eyJ{url64:33}.eyJ{url64:30-70}.{url64:43} {base64:40}
    {base64:42}== {base62:24-48} {BASE36:20-31} {base32:26-32} {hex:32} {hex:40} {HEX:40} {hex:64}
""".split()
NAMED_SECRET_TEMPLATES = """
    {base62:8-20} {base36:8-24} {hex:16-24} {low:5-9}{digit:2-4} {up:1}{low:5-8}{digit:1-4}
    {up:1}{base36:4-7}@{base62:3-6} {base62:5-7}!{base62:3-6} {hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}
""".split()
NON_SECRET_TEMPLATES = """
    {low:2-12} {low:13-30} {up:3-28} {up:1}{low:2-22} {accented:4-26} {up:1}{accented:4-20} {digit:1-6} {digit:13-19}
    {hex:7} {hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12} {low:3-16}.{digit:2}@{low:4}{digit:1}.{low:7}.com
    {digit:1-3}.{digit:1-3}.{digit:1-3}.{digit:1-3} ({digit:3}) {digit:3}-{digit:4} 20{digit:2}-0{digit:1}-1{digit:1}
    v{digit:1}.{digit:1-2}.{digit:1} https://{low:4-9}.org/{low:3-9}/{digit:1-5}?{low:2-5}={low:1-6} #{hex:6}
    /{low:3}/{low:3-8}/{low:4-9}_{low:3-6}{digit:1}.{low:2-4} {low:3-6}{up:1}{low:3-9}{up:1}{low:3-9}
    {up:1}{low:3-8}{up:1}{low:3-8}{up:1}{low:3-8}{up:1}{low:3-8} {up:3-8}_{up:3-8} {low:3-5}{digit:1-3}
    {up:2-4}{digit:2-4}
""".split()
CODE_TEMPLATES = """
    {low:1-6}{digit:1-2}{low:3-10} {low:4-10}{digit:1} {low:3-7}{digit:3-6} {low:3-8}_{low:2-6}{digit:1} 0x{hex:2-8}
    {up:1}{low:3-7}{digit:1-2}{up:1}{low:3-7} {digit:1}E+{digit:1-2} {digit:1}.{digit:4-15} {equals:2-30} {dash:2-30}
    +{dash:3-9}+{dash:3-9}+{dash:3-9}+ +{equals:3-9}+{equals:3-9}+ {mark:2-8}
""".split()
PLACEHOLDERS = "null none true ${{up:4-9}_{up:3-6}} <{low:4-9}> ******** ... os.environ['{up:4-12}'] {low:2-6}".split()
SECRET_NAMES = """
    password passwd pwd pass passphrase secret token api_key apikey api-key access_key secret_key private_key
    client_secret auth_token access_token db_password credential credentials auth signing_key
""".split()
NON_SECRET_NAMES = "name host port user id version path url email date color request_id type class level {low:3-10}".split()
ASSIGNMENT_TEMPLATES = """%s=%s|%s = %s|%s: %s|%s = "%s"|%s='%s'|"%s": "%s",|export %s=%s|--%s %s|?%s=%s&""".split(
    "|"
)
SECRET_CONTEXTS = (
    "Authorization: Bearer %s",
    "postgres://{low:3-8}:%s@{low:4-9}/{low:3-6}",
    "the password is %s",
)
CODE_CONTEXTS = (
    "%s",
    "# %s",
    "('{low:3-8}', '%s')",
    "{low:2-6}(%s)",
    "if {low:1-5} != %s:",
    "{low:2-8} = %s",
)
SUFFIXES = ("", "", "", "", ".", ",", ";", "!!", "###", " |")

_TEMPLATE_FIELD_PATTERN = re.compile(r"\{(\w+):(\d+)(?:-(\d+))?\}")


def make_examples(excerpts: Sequence[str], count: int, seed: int = 0) -> list[Example]:
    """Generate config files and ``excerpts`` with insertions, labelled with the (start, end) spans of their secrets."""
    rng, examples = random.Random(seed), []
    for index in range(count):
        is_config_file = index % 3 == 0
        parts = (
            []
            if is_config_file
            else [(word, "", "") for word in _sample_background_words(rng, excerpts)]
        )
        for _ in range(rng.randint(1, 5) if is_config_file else rng.randint(0, 3)):
            parts.insert(rng.randint(0, len(parts)), _sample_insertion(rng))
        text, spans = "", []
        for prefix, secret, suffix in parts:
            if secret:
                spans.append((len(text + prefix), len(text + prefix + secret)))
            text += prefix + secret + suffix + ("\n" if is_config_file else " ")
        examples.append((text, spans))
    return examples


def _sample_background_words(rng: random.Random, excerpts: Sequence[str]) -> list[str]:
    if excerpts and rng.random() < 0.8:
        return rng.choice(excerpts).split(" ")
    return [
        _fill_template(rng, "{low:1-9}") + rng.choice(SUFFIXES[:6])
        for _ in range(rng.randint(0, 25))
    ]


def _sample_insertion(rng: random.Random) -> tuple[str, str, str]:
    """Sample a (prefix, secret, suffix) tuple. The secret is empty for negative examples."""

    def sample_assignment(names: list[str]) -> str:
        name = _fill_template(rng, rng.choice(names))
        return rng.choice(ASSIGNMENT_TEMPLATES) % (
            rng.choice([name, name, name.upper(), name.title()]),
            "%s",
        )

    context, templates, is_secret = rng.choice(
        [
            (sample_assignment(SECRET_NAMES), STANDALONE_SECRET_TEMPLATES, True),
            (sample_assignment(SECRET_NAMES), NAMED_SECRET_TEMPLATES, True),
            (
                _fill_template(rng, rng.choice(SECRET_CONTEXTS)),
                NAMED_SECRET_TEMPLATES[:5] + STANDALONE_SECRET_TEMPLATES[-8:],
                True,
            ),
            (
                rng.choice(["%s", "%s", sample_assignment(NON_SECRET_NAMES)]),
                STANDALONE_SECRET_TEMPLATES,
                True,
            ),
            (sample_assignment(SECRET_NAMES), PLACEHOLDERS, False),
            (sample_assignment(NON_SECRET_NAMES), NON_SECRET_TEMPLATES, False),
            (sample_assignment(NON_SECRET_NAMES), NON_SECRET_TEMPLATES, False),
            (
                rng.choice([*SECRET_NAMES, "password is"]) + " %s",
                NON_SECRET_TEMPLATES[:6],
                False,
            ),
            ("%s", NON_SECRET_TEMPLATES, False),
            ("%s", NON_SECRET_TEMPLATES, False),
            (sample_assignment(NON_SECRET_NAMES), CODE_TEMPLATES, False),
            (_fill_template(rng, rng.choice(CODE_CONTEXTS)), CODE_TEMPLATES, False),
        ]
    )
    (prefix, suffix), value = (context + rng.choice(SUFFIXES)).split(
        "%s"
    ), _fill_template(rng, rng.choice(templates))
    return (prefix, value, suffix) if is_secret else (prefix + value, "", suffix)


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_field(field: re.Match) -> str:
        return "".join(
            rng.choices(
                ALPHABETS[field[1]],
                k=rng.randint(int(field[2]), int(field[3] or field[2])),
            )
        )

    return _TEMPLATE_FIELD_PATTERN.sub(expand_field, template)
