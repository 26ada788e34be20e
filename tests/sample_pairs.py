"""The 74-pair sample of user and business ids, grouped by user."""

SAMPLE = {
    "1": "98 100 101 102",
    "2": "97 99 100 101",
    "3": "97 98 99 102 103 105",
    "4": "97 99 101 102 103",
    "5": "97 98",
    "6": "101 102",
    "7": "97 99 101",
    "8": "97 98 99 102 103 104",
    "9": "97 98 99",
    "10": "97 98",
    "11": "97 98 99",
    "12": "98 100 101 102 105 106 107 108",
    "13": "98 99 100 101 102 103 105 106 107 108",
    "14": "97",
    "15": "97 99 101",
    "16": "98 99 100 101",
    "17": "97 99",
    "18": "97 98 99",
    "19": "97 98 102",
}

# SHA-256 of the expected report for business baskets of users, support 3,
# two chunks split by business id parity.
GOLDEN_REPORT_SHA256 = "e509e3b90ec84bdede1c3ad710dc82173f67a710f145fdf99e7b3c8205b25d13"


def sample_rows() -> list[tuple[str, str]]:
    return [(user, business) for user, items in SAMPLE.items() for business in items.split()]
