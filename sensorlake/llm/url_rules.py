"""A starter blocklist of URL patterns for pages that are unsuitable as training text."""

from __future__ import annotations

from sensorlake.llm.url_filter import ALLOW, Rule

# Keywords that block a site when they appear in its hostname.
_HOST_WORDS = {
    "gambling": "bets betting casino jackpot poker roulette slots sportsbook",
    "adult": "adult escort escorts porn porno xxx",
    "pharmacy": "pills steroids",
    "spam": "backlinks linkfarm spam warez",
    "advertising": "ads adserver adservice banners popunder",
}

# Dynamically generated pages and non-text files.
_PAGE_PATTERNS = {
    "account page": "/login^ /logout^ /signin^ /signup^ /wp-admin/ /wp-login.php^",
    "shopping cart": "/cart/ /checkout/ ^add-to-cart=",
    "session": "^jsessionid= ^phpsessid= ^sessionid=",
    "search results": "/search?*q=",
    "download": "/*.apk| /*.dmg| /*.exe| /*.iso| /*.torrent| /*.zip|",
}

# Known false positives of the host keywords. These patterns are longer, so they take precedence.
_EXCEPTIONS = "adult-education adult-learning anti-spam"

UNWANTED_PAGES = (
    *(
        Rule(f"^{keyword}^", name=category, host_only=True)
        for category, keywords in _HOST_WORDS.items()
        for keyword in keywords.split()
    ),
    *(
        Rule(pattern, name=category)
        for category, patterns in _PAGE_PATTERNS.items()
        for pattern in patterns.split()
    ),
    *(
        Rule(f"^{phrase}^", ALLOW, "exception", host_only=True)
        for phrase in _EXCEPTIONS.split()
    ),
)
