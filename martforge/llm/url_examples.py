"""Names of web sites for training the filter of page addresses, made up for it and written word by word."""

# Gambling, adult content, medicine sales, advertising networks, link farms and downloads of pirated goods.
UNWANTED = """
casino palace; casino royal bonus; online casino jackpot; live casino slots; poker stars bonus; free poker chips;
slot machine spins; lucky slots; mega jackpot; roulette wheel win; blackjack cash; live bets; sports betting odds;
bet bonus; betting tips win; bingo prize; lottery winner; adult video; adult cams; sex cams; sex dating;
hot girls cams; porn tube; xxx video; xxx porn; nude cams; escort girls; adult dating; pain pills; pills shop;
viagra pills; cialis cheap; cheap viagra online; diet pills; pharmacy no prescription; steroids cheap; ads exchange;
ads server; ad clicks; ad banner; click track; pixel tracker; popup ads; tracking pixel; banner ads exchange;
spam links; link farm; seo links cheap; buy backlinks; cheap followers; buy likes; keyword spam;
free cracks; crack serial keys; warez downloads; torrent cracks; cheap replica watches; replica bags;
payday loans; instant payday cash; fast cash loans; get rich quick; easy money now; bitcoin doubler; crypto giveaway;
free gift card; free iphone winner; prize winner claim; cheap meds; miracle weight loss
"""
WANTED = """
city library; public library books; national museum; science museum; daily news; morning news; world news today;
history notes; my travel diary; travel guide; food recipes; family recipes; garden tips; green garden; home garden;
open source code; code notes; python notes; data science; computer science; math lessons; online school; high school;
university press; research journal; medical journal; health service; children hospital; health tips; music school;
classical music; film review; book review; book club; video lessons; photo gallery; art gallery; sports club;
football club; chess club; running club; weather report; local weather; city council; state court; law review;
tax office; post office; train times; bus times; bike shop; coffee shop; book shop; free software; free encyclopedia;
free lessons; online dictionary; language learning; wild birds; bird watch; mountain hiking; river fishing; farm shop;
organic food; family doctor; wind power; solar energy; space telescope; physics forum; support forum; developer docs;
user manual; cooking at home; win without war; save the trees; animal rescue; used cars; house plans; job market
"""


def named(text: str) -> list[list[str]]:
    """The names as lists of words."""
    return [name.split() for name in text.split(";")]
