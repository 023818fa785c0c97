"""Words in the addresses of pages that are no use for training, by category."""

from __future__ import annotations

from sparecast.llm.url_filter import BLOCK, PatternRule

#: Words that say so anywhere in an address.
WORDS = {
    "gambling": "casino casinos onlinecasino poker onlinepoker bets bet betting sportsbook bookmaker bookmakers jackpot slots slotmachine roulette blackjack baccarat wager wagering gambling gamble lotto lottery bingo",
    "pharmacy": "pills pharmacy pharma onlinepharmacy viagra cialis levitra xanax valium tramadol ambien phentermine kamagra steroids painkillers prescriptionfree noprescription weightloss dietpills",
    "adult": "porn porno freeporn xxx sex adult escort escorts nude nudes camgirls livecams webcamsex hentai milf fetish erotic erotica stripper striptease hookup hookups onlyfans",
}

#: Words that say so in the name of a host; in a path they are common.
HOST_WORDS = {
    "adverts": "ad ads adserver adservice adsystem adnetwork adtech advert adverts advertising banner banners popunder popads promo promos sponsor sponsored affiliate affiliates doubleclick",
    "trackers": "track tracker trackers tracking pixel telemetry metrics beacon beacons analytics clicks clickcount counter hitcounter retarget",
    "spam": "spam spammer spamfarm linkfarm linkexchange backlinks buylinks seolinks cheapseo doorway clickbait getrichquick freemoney fastcash payday paydayloans replica replicas fakewatches giveaway freegift giftcards warez crackz keygen serialz",
}


def category_rules() -> list[PatternRule]:
    """A blocking rule for each word."""
    anywhere = [PatternRule(BLOCK, f"^{word}^") for words in WORDS.values() for word in words.split()]
    return anywhere + [PatternRule(BLOCK, f"|^{word}^") for words in HOST_WORDS.values() for word in words.split()]
