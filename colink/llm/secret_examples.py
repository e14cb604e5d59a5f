"""Synthetic training passages for the secret tagger.

Corpora do not come with labelled secrets, and the rules only label a few kinds. To cover other
common formats, random secrets and similar-looking benign values are inserted into corpus passages.
"""

import random
import re
import string
from typing import NamedTuple

_ALPHABETS = {
    "hex": "0123456789abcdef",
    "digits": string.digits,
    "letters": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "capitals": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
}
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+))?\}")

# In these templates, {alphabet:n} expands to n random characters, and {alphabet} to two to eight.
_STANDALONE_SECRET_TEMPLATES = (
    "ghp_{mixed:36}",
    "gho_{mixed:36}",
    "glpat-{urlsafe:20}",
    "npm_{mixed:36}",
    "sk_live_{mixed:24}",
    "sk-{mixed:48}",
    "xoxb-{digits:12}-{mixed:24}",
    "AIza{urlsafe:35}",
    "AKIA{capitals:16}",
    "eyJ{mixed:20}.eyJ{mixed:40}.{urlsafe:43}",
    "{hex:40}",
)
_CONTEXTUAL_SECRET_TEMPLATES = (
    "{mixed:10}",
    "{mixed:14}",
    "{mixed:20}",
    "{mixed:32}",
    "{hex:16}",
    "{hex:24}",
    "{base64:40}",
    "{base64:22}==",
    "{urlsafe:30}",
)
# In these contexts, % is the placeholder for the value.
_SECRET_CONTEXTS = (
    "password %",
    "my password is %",
    "pwd=%",
    "pass: %",
    "passphrase: '%'",
    'secret = "%"',
    "SECRET_KEY=%",
    "client_secret: %",
    '"private_key": "%",',
    "access key %",
    "auth=%",
    "credentials: %",
    "Authorization: Bearer %",
    "X-Api-Key: %",
    "with the token %",
)
_BENIGN_VALUE_TEMPLATES = (
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "{hex:7}",
    "#{hex:6}",
    "{digits:16}",
    "{digits:8}",
    "{digits:4}-{digits:2}-{digits:2}T{digits:2}:{digits:2}:{digits:2}Z",
    "v{digits:1}.{digits:2}.{digits:1}",
    "{digits:3}.{digits:2}.{digits:3}.{digits:1}",
    "+1 ({digits:3}) {digits:3}-{digits:4}",
    "{letters:7}.{digits:2}@{letters:4}{digits:1}.example.com",
    "https://www.{letters}.org/{letters}/{letters}-{digits}.html",
    "/{letters}/{letters}/{letters}_{letters}.{letters:3}",
    "{letters:26}",
    "{upper}{digits:4}",
    "{upper}-{digits:1}.{digits:1}",
    "{digits:1}e-{digits:1}",
)
# Source code identifiers and the contexts they appear in.
_IDENTIFIER_TEMPLATES = (
    *(
        "{letters}" + "{upper:1}{letters}" * num_extra_words
        for num_extra_words in range(1, 5)
    ),
    *("{upper:1}{letters}" * num_words for num_words in range(2, 5)),
    *(
        "_".join([word] * num_words)
        for word in ("{letters}", "{upper}")
        for num_words in (2, 3, 4)
    ),
    "{upper:3}{upper:1}{letters}{upper:1}{letters}",
    "{letters}{digits:1}{letters:3}",
    "{upper:1}{letters}{digits:1}{upper:1}{letters}",
    "{letters}{digits:2}",
)
_CODE_CONTEXTS = (
    "%",
    "%(x)",
    "self.%",
    "x = %()",
    '"%": 1,',
    "%=0.5,",
    "List[%]",
    "f(%, y)",
    "%.run",
)
_BENIGN_CONTEXTS = (
    "%",
    "%",
    "%",
    "id=%",
    "request id: %",
    'name = "%"',
    '"version": "%",',
)
_BENIGN_PROSE_TEMPLATES = (
    "{letters:3} {letters:6}",
    "{letters:8} {letters:2}",
    "{letters:5}.",
)


class Passage(NamedTuple):
    """A text passage with its source file's class and the character ranges of its secrets."""

    text: str
    file_class: int
    secrets: list[tuple[int, int]]


def generate_synthetic_passages(
    base_passages: list[Passage], count: int, seed: int
) -> list[Passage]:
    """Generate passages by inserting a secret or benign value at a random word boundary.

    ``base_passages`` must not already contain secrets.
    """
    rng = random.Random(seed)
    base_passages = base_passages or [Passage("", 0, [])]

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(_ALPHABETS[match[1]], k=int(match[2] or rng.randint(2, 8)))
        )

    passages = []
    for _ in range(count):
        contexts, templates, is_secret = rng.choice(
            [
                (("%",) * 15 + _SECRET_CONTEXTS, _STANDALONE_SECRET_TEMPLATES, True),
                (_SECRET_CONTEXTS, _CONTEXTUAL_SECRET_TEMPLATES, True),
                (_BENIGN_CONTEXTS, _BENIGN_VALUE_TEMPLATES, False),
                (_CODE_CONTEXTS, _IDENTIFIER_TEMPLATES, False),
                (
                    [context for context in _SECRET_CONTEXTS if context[-2:] == " %"],
                    _BENIGN_PROSE_TEMPLATES,
                    False,
                ),
            ]
        )
        value = _PLACEHOLDER_PATTERN.sub(expand_placeholder, rng.choice(templates))
        base_passage = rng.choice(base_passages)
        words = base_passage.text.split(" ")
        insert_idx = rng.randint(0, len(words))
        prefix, suffix = rng.choice(contexts).split("%")
        before = " ".join([*words[:insert_idx], prefix])
        after = " ".join([suffix, *words[insert_idx:]])
        after = after if suffix else rng.choice(["", "", "", ".", ","]) + after
        secret_ranges = [(len(before), len(before) + len(value))] if is_secret else []
        passages.append(
            Passage(before + value + after, base_passage.file_class, secret_ranges)
        )
    return passages
