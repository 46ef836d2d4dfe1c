"""Labelled strings that teach what keys and ordinary identifiers look like.

Keys are drawn evenly from the alphabets in which they are usually written.
Identifiers are common words of code and prose, joined in the usual styles,
and numbers, dates and drawn lines. Both have a fixed size and are the same in
every run.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "base64url": string.digits + string.ascii_letters + "-_",
}
WORDS = """
about above absolute access account action active address after agent album alias align allow amount analysis angle
animal answer append application archive argument array article assert asset assign async attribute audio author auto
average background backup balance band base batch before begin best between binary block board body book border bottom
bound branch bridge browser bucket buffer build button byte cache calendar call camera cancel capacity capture card
category center chain change channel character charge chart check child choice circle city class clean click client
clock close cloud cluster code collection color column command comment commit common company compare complete component
compute config connection constant contact container content context control convert cookie copy core correct count
country course cover create credit current cursor custom customer daily data database date debug decode default define
delay delete delivery depth describe design detail device dialog dictionary different digit direct directory disable
discount display distance document domain double download draft driver duration dynamic early edge edit effect element
email employee empty enable encode engine entry environment equal error event every example exception execute exist
expected export expression extension external factory failure family feature field figure file filter final finish first
fixed flag float flow folder follow font force foreign format forward frame free frequency friend from function future
gallery game general generate global good government graph green grid group growth guide handler hardware hash have
header health height hello help hidden high history home host hour house human icon identifier image import include
index info inner input insert install instance integer interface internal interval invalid inventory invoice issue item
iterator january join journal json jump just keep kernel keyword kind knowledge label language large last latest layer
layout leader learn left legal length letter level library license light limit line link list load local location lock
logger login long lookup loop lower machine main manager manual mapping margin market master match matrix maximum
measure media member memory menu merge message metadata method middle migration minimum minute missing mobile mode model
module money monitor month mouse move multiple music name national native navigation nested network never next night node
normal note notification number object offset online only open operation optimizer option order organization origin other
output over owner package page paint panel parameter parent parser partition party password patch path pattern payment
people percent performance period permission person phone picture pixel place plan platform player plugin point policy
position power prefix present preview price primary print private problem process product profile program progress
project property protocol provider proxy public purchase quality quantity query question queue quick quote random range
rate read ready reason receive recent record recursive reference refresh region register release remote remove render
repeat replace reply report repository request required research reset resource response result return review right role
room root rotate round route rule runtime safe sale sample save scale schedule schema school science scope score screen
script scroll search season second section security select send sensor sequence series server service session setting
shadow shape share shell shipping shop short should show side signal signature simple single size skill small social
software sort source space special speed split stack stage standard start state static station status step stock stop
storage store stream street string strong structure student style subject submit success summary supplier support switch
symbol sync syntax system table target task team template temporary terminal test text theme there thing thread through
thumbnail ticket time title today toggle token tool topic total touch track traffic training transaction transfer
translate transport travel tree trigger true type unique unit universal unknown unlock update upload upper usage user
utility valid value variable vector vehicle vendor version vertical video view virtual visible visit voice volume
wait wallet warning water weather website week weight welcome where which white widget width window with without word
work worker workflow world wrapper write year yellow young zero zone
aber achtung anzeige arbeit auch aufgabe ausgabe beispiel bericht beschreibung bundesregierung datei durchschnitt
einstellung entwicklung erfahrung freundschaft gemeinschaft geschichte geschwindigkeit gesellschaft gesundheit
haupt jahr kranken leistung mitglied nachricht oder richtlinie schule sicherheit sprache straffe umwelt unternehmen
verantwortung verarbeitung versicherung verwaltung wissenschaft wirtschaft zeichen zeitung zusammenarbeit
aujourd avec bonjour chaque conseil demande developpement environnement gouvernement heureux jour logiciel maison
naissance nouveau parole question rapport semaine toujours travail utilisateur vitesse voyage
ahora archivo ayuntamiento buscar ciudad conocimiento cuenta desarrollo empresa funcionamiento gobierno historia
informacion mensaje nombre pagina palabra pregunta responsabilidad trabajo usuario valor ventana
""".split()
_STYLES = [
    "_".join, "-".join, "/".join, "".join,
    lambda words: "_".join(words).upper(),
    lambda words: "".join(w.capitalize() for w in words),
    lambda words: words[0] + "".join(w.capitalize() for w in words[1:]),
    lambda words: "/".join(w.capitalize() for w in words),
]


def random_key(rng: random.Random, alphabet: str) -> str:
    """A key of 16 to 40 characters."""
    return "".join(rng.choices(alphabet, k=rng.randrange(16, 41)))


def identifier(rng: random.Random, words: list[str]) -> str:
    """Two to five words in one of the usual styles, at times with a number."""
    name = rng.choice(_STYLES)(rng.choices(words, k=rng.randrange(2, 6)))
    return name + rng.choice(["", "", "", f"_{rng.randrange(100)}", f"{rng.randrange(10)}", f"-{rng.randrange(1990, 2040)}"])


def number(rng: random.Random) -> str:
    """A long number, a time stamp, a dated path or a line drawn with one character."""
    year, month, day, rest = rng.randrange(1990, 2040), rng.randrange(1, 13), rng.randrange(1, 29), rng.randrange(10**6)
    return rng.choice([str(rng.randrange(10**15, 10**20)), f"{year}-{month:02}-{day:02}T{rest:06}",
                       f"{year}/{month:02}/{day:02}/{rest:06}", f"{year}{month:02}{day:02}_{rest:06}",
                       rng.choice("-_/+") * rng.randrange(16, 80)])


def labelled_sample(keys: int = 2_000, identifiers: int = 20_000, numbers: int = 2_000) -> Iterator[tuple[str, bool]]:
    """Strings and whether they are random: ``keys`` of each alphabet, and ordinary ones."""
    rng = random.Random(1)
    for alphabet in ALPHABETS.values():
        yield from ((random_key(rng, alphabet), True) for _ in range(keys))
    yield from ((identifier(rng, WORDS), False) for _ in range(identifiers))
    yield from ((number(rng), False) for _ in range(numbers))
