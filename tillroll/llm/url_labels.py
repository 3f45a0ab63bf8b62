"""A small table of labelled web addresses, from which the address classifier learns kinds of sites.

All hosts are invented. Host prefixes, top-level domains and ordinary paths are dealt out alike to wanted and
unwanted sites, so that only the names tell them apart.
"""

from __future__ import annotations

WANTED_SITES = """
city-library school-science university-press museum-history weather-today garden-notes cooking-recipes travel-diary
daily-news local-herald health-clinic hospital-care math-lessons physics-forum chemistry-lab biology-atlas music-theory
orchestra-hall theatre-guide film-review book-club poetry-corner language-course grammar-help dictionary-words
encyclopedia open-source code-manual linux-docs database-guide software-blog hardware-test electronics-kit bike-repair
car-workshop railway-times airport-info harbour-town mountain-hiking river-trail forest-service wildlife-park bird-watch
dog-training cat-care horse-riding farmers-market organic-farming bakery-house coffee-roaster tea-shop wine-cellar
restaurant-guide hotel-review family-advice parents-net kids-learning sports-results football-club tennis-league
chess-board running-group yoga-studio fitness-plan nutrition-facts pharmacy-info medical-journal law-review court-records
city-council parliament-watch tax-advice bank-info insurance-help economy-report business-weekly job-board career-center
architecture design-studio photo-gallery painting-school craft-ideas knitting-circle wood-workshop house-building
energy-saving solar-power climate-data ocean-research space-telescope astronomy geology-maps archaeology philosophy
religion-history charity-fund volunteer-group youth-center senior-living community-radio podcast-archive newsletter
government-data statistics research-institute conference academy
thornton henderson whitman sheridan the-other-thing northern-weather together gathering thoughts threads others
""".split()

UNWANTED_SITES = """
casino-royal online-casino casinobonus best-casino vip-casino slots-jackpot mega-slots poker-cash roulette-spin bet-now
sports-betting bets-online livebets quickbets win-money win-big jackpot-win lotto-winner free-spins free-money
free-prizes free-gift-card adult-video adult-chat adultcams adult-dating xxx-movies x-rated porn-tube sexcams
hot-singles escort-girls nude-pics webcam-girls pills-online diet-pills pillshop viagra-cheap cheap-meds cheap-viagra
cheap-replica cheap-followers weight-loss-miracle steroids-shop ads-server adserver click-ads popup-ads ads-network
banner-ads track-pixel tracker-click user-track tracking-ads spam-mail spamlinks link-spam link-farm content-farm
click-farm seo-farm buy-backlinks buy-likes payday-loan fast-loans crypto-doubler get-rich-quick warez-download
crack-keygen serial-keys torrent-movies fake-watches fake-passport phishing-login malware-host
""".split()

WANTED_PATHS = ["/about", "/news/2021/report.html", "/articles/history", "/docs/manual/", "/blog/our-garden", "/contact.html"]
UNWANTED_PATHS = """
/casino/bonus /online-casino.html /slots/free-spins /porn/video /xxx/pics.html /adult/cams/
/buy-viagra /cheap-pills.html /ads/click /track/pixel /spam/links/ /warez/keygen
""".split()
ORDINARY_PATHS = ["/", "/en/1204", "/de/77.html", "/fr/5310/", "/es/892", "/en/46.html", "/index.html"]

_PREFIXES = ["", "www.", "m.", "blog."]
_DOMAINS = ["com", "example.com", "net", "example.net", "org", "example.org", "info"]


def labelled_urls() -> list[tuple[str, bool]]:
    """``(url, block)``: every site at several addresses, and telling paths on wanted sites."""
    rows = []

    def add(site: str, path: str, block: bool) -> None:
        i = len(rows)
        rows.append((f"https://{_PREFIXES[i % 4]}{site}.{_DOMAINS[i % 7]}{path}", block))

    for sites, block in ((WANTED_SITES, False), (UNWANTED_SITES, True)):
        for i, site in enumerate(sites):
            for k in range(3):
                add(site, ORDINARY_PATHS[(i + 2 * k) % 7], block)
    for paths, block in ((WANTED_PATHS, False), (UNWANTED_PATHS, True)):
        for i, path in enumerate(paths):
            for k in range(6):
                add(WANTED_SITES[7 * i + k], path, block)
    return rows
