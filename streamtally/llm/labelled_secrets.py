"""Labelled lines from which the secret tagger learns. All of them are invented; no credential here was ever valid.

``«»`` encloses what is secret. ``{mixed}``, ``{hex}``, ``{upper}``, ``{lower}`` and ``{digits}`` stand for random
characters of that kind, made anew each time, and ``{word}`` for one of ``WORDS``. Mixed ones hold a digit.
"""

from __future__ import annotations

import random
import re

WORDS = "river stone garden market window paper silver morning letter bridge orange planet winter doctor".split()

SETTINGS = """
DB_PASS=«{mixed}»
export SERVICE_KEY=«{mixed}»
auth: «{mixed}/{mixed}+{mixed}»
credentials = "«{mixed}»"
"access_key": "«{upper}{digits}{upper}»",
client_key: '«{hex}»'
Authorization: Bearer «{mixed}.{mixed}.{mixed}»
Authorization: Basic «{mixed}{mixed}==»
private_key="«{mixed}/{mixed}/{mixed}»"
signing-key: «{mixed}-{mixed}_{mixed}»
pwd=«{lower}{digits}{upper}{digits}»;
https://{word}:«{mixed}»@{word}.example.com/{word}
ghp_«{mixed}{mixed}»
//registry.example.com/:_auth=«{mixed}{mixed}»
passphrase: «{lower}-{lower}-{lower}-{lower}»
SESSION={digits}
version = "{digits}.4.{digits}"
id: {lower}{digits}
commit {hex}
checksum sha256:{hex}{hex}
etag: "{hex}"
build={upper}-{digits}-{word}
image: {word}/{word}:v{digits}
href="https://{word}.example.com/{word}/{digits}/{word}{digits}.html"
user{digits}@{word}.example.com
<td width="{digits}px">{word}{digits}</td>
uuid = "{hex}-{digits}"
size: {digits}x{digits}px
font-{word}-{digits}: url({word}{digits}.woff2);
""".strip().split("\n")

PROSE = """
Please log in with the password «{mixed}» and change it today.
The login is {word} and the pass is «{lower}{digits}{upper}».
My key for the {word} account: «{mixed}{mixed}».
Use «{mixed}-{mixed}» as the credentials for the {word} server.
New auth key «{hex}» was sent to the {word} team.
Die Überprüfung der {word}-Geschäftsbedingungen, schließlich außergewöhnlich, läuft während der Öffnungszeiten.
La información y la organización del {word} están aquí; mañana habrá más señales, según el señor Núñez.
Où êtes-vous allés ? L'éducation, très précieuse, reste à côté du {word} français, même à l'étranger.
Internationalisation, responsibilities and unforeseeableconsequences: the {word} | {word} of it all.
Write to {word}.{digits}@mail{digits}.example.com before the {word} closes.
The {word} at {digits}.{digits}.{digits}.{digits} answered late.
Call +1 ({digits}) {digits}-{digits} and ask for the {word}.
Order {upper}{digits} left the {word} on the {digits}th.
Card {digits}{digits} was used for the {word}.
See https://{word}.example.com/{word}-{digits}-{word} for the {word}.
Licensed under CC BY-NC {digits}.0, copyright {digits}-{digits} the {word} authors.
Flight {upper}{digits}/{upper}{digits} and room {digits}{lower} were changed.
The {word}{digits}{word} file, see @{word}{digits} and #{word}{digits}.
The COVID-{digits} {word} of the mid-{digits}s had {digits}km/h and {digits}mg/l.
Chapter{digits}:{word}, ISBN {digits}-{digits}-{digits}-X, the {digits}-year-old {word}.
{word}!! {word}{digits}!! {upper}{digits}$$$ {word}%%% {digits}*** {word}
""".strip().split("\n")

_CHARACTERS = {"hex": "0123456789abcdef", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": "abcdefghijklmnopqrstuvwxyz", "digits": "0123456789"}
_CHARACTERS["mixed"] = _CHARACTERS["upper"] + _CHARACTERS["lower"] + _CHARACTERS["digits"]
_LENGTHS = {"hex": (24, 48), "upper": (2, 6), "lower": (3, 6), "digits": (1, 8), "mixed": (9, 24)}


def labelled_texts(n: int, seed: int) -> list[tuple[str, list[tuple[int, int]]]]:
    """``n`` texts of a few lines each, with the places of their secrets."""
    rng = random.Random(seed)

    def filled(gap: re.Match) -> str:
        kind = gap[1]
        if kind == "word":
            return rng.choice(WORDS)
        made = rng.choices(_CHARACTERS[kind], k=rng.randint(*_LENGTHS[kind]))
        if kind == "mixed":
            made[rng.randrange(len(made))] = rng.choice(_CHARACTERS["digits"])
        return "".join(made)

    out = []
    for k in range(n):
        marked = re.sub(r"\{(\w+)\}", filled, "\n".join(rng.choices(PROSE if k % 2 else SETTINGS, k=5)))
        pieces = re.split("[«»]", marked)
        ends = [sum(map(len, pieces[:i + 1])) for i in range(len(pieces))]
        out.append(("".join(pieces), [(ends[i - 1], ends[i]) for i in range(1, len(pieces), 2)]))
    return out
