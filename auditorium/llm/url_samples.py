"""Labelled web addresses that teach what unwanted sites look like.

Unwanted addresses name gambling, medicines without prescription, adult
content, fast credit, pirated goods, bought links or advertising networks. Ordinary ones are built
in the same frames from common words and made-up names. The sample has a fixed
size and is the same in every run.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

from auditorium.llm.key_samples import WORDS

UNWANTED = """
casino casinos poker roulette blackjack jackpot slots slot bet bets betting bookmaker bookie sportsbook lottery gambling
gamble wager bingo pokies viagra cialis levitra pill pills pharmacy pharma prescription tramadol xanax steroids diet
slimming weightloss porn porno xxx sex sexy adult nude nudes naked erotic escort escorts camgirls webcams hentai hookup
payday loan loans quickcash forex binary crypto bitcoin pump giveaway replica replicas rolex counterfeit torrent torrents
warez cracked crack keygen serials nulled pirated spam seo backlink backlinks linkfarm clickbait doorway traffic essays
dofollow malware phishing hacks cheats aimbot ads adserver adclick popunder popups banners tracker trackers affiliates
""".split()
FILLERS = "best free online cheap buy win winner top hot live real money 24 777 pro club easy fast cash vip bonus farm king".split()
SYLLABLES = ("th er in on an re ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve tion ment ble ly wh sh "
             "ka mo li zu ro be ni ta so vi ga lo mi ra che qui sch eau eur ung lich ant ado ero").split()
_PREFIXES = ["", "", "www.", "www.", "m.", "blog.", "en.", "shop.", "news."]
_ENDINGS = ["com", "com", "org", "net", "info", "de", "fr", "es", "co.uk", "example.com", "example.org", "example.net"]
_JOINS = ["", "-", "-"]


def ordinary_name(rng: random.Random, words: list[str]) -> str:
    """A common word or two, or a made-up name."""
    if rng.random() < 0.5:
        return rng.choice(_JOINS).join(rng.choices(words, k=rng.randrange(1, 3)))
    return "".join(rng.choices(SYLLABLES, k=rng.randrange(2, 5)))


def unwanted_name(rng: random.Random, words: list[str]) -> str:
    """An unwanted word, mostly beside another one or a word that advertises it."""
    parts = [rng.choice(words), *rng.choices(words + FILLERS * 3, k=rng.randrange(0, 3))]
    rng.shuffle(parts)
    return rng.choice(_JOINS).join(parts)


def address(rng: random.Random, name: str, page: str) -> str:
    """Host and path of a page on the named site."""
    language, number = rng.choice(["en", "fr", "de", "es", "it"]), rng.randrange(2000)
    path = rng.choice(["", "/", f"/{language}/{number}", f"/{language}/{number}.html", f"/{language}/{page}",
                       f"/{page}/{number}", f"/{page}.html", f"/{rng.randrange(2000, 2030)}/{page}/"])
    return f"{rng.choice(_PREFIXES)}{name}.{rng.choice(_ENDINGS)}{path}"


def labelled_addresses(size: int = 8_000, seed: int = 1, unwanted: list[str] = UNWANTED, ordinary: list[str] = WORDS
                       ) -> Iterator[tuple[str, bool]]:
    """``size`` addresses of each kind and whether they are accepted."""
    rng = random.Random(seed)
    for _ in range(size):
        yield address(rng, ordinary_name(rng, ordinary), ordinary_name(rng, ordinary)), True
        page = rng.choice([unwanted_name(rng, unwanted), ordinary_name(rng, ordinary)])
        yield address(rng, unwanted_name(rng, unwanted), page), False
