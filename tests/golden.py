"""Golden dataset: a small synthetic source and the expected mart, calculated by hand."""

from tests.rows import metric, payment, quote

RATES = [
    quote(
        "2022-10-01", "0.960"
    ),  # deduplicated in favor of the lower rate with the same timestamp
    quote("2022-10-01", "0.950"),
    quote("2022-10-01", "0.900", into=430),  # target is not the reporting currency
    quote("2022-10-01", "1.053", code=420, into=450),  # inverse rates are never derived
    quote("2022-10-01", "1.055", code=430),
    quote("2022-10-01", None, code=450),  # incomplete
    quote("2022-10-01", "100", code=460),  # rejected
    quote("2022-10-02", "1.000"),
    quote(
        "2022-10-02 12:00", "1.100"
    ),  # a second quote double-counts the day's payments
]
PAYMENTS = [
    payment(1, "2022-10-01 09:00:00", status="queued"),
    payment(1, "2022-10-01 09:00:05"),
    payment(1, "2022-10-01 09:00:05"),  # exact duplicate
    payment(2, "2022-10-01 10:00", amount=-40),
    payment(
        3, "2022-10-01 11:00", sender=2, recipient=-1, amount=200
    ),  # cash transactions are retained
    payment(4, "2022-10-01 23:59:59.999", sender=3, amount=10),
    payment(5, "2022-10-01 12:00", sender=-1, amount=999),  # test account
    payment(
        6, "2022-10-01 12:00", sender=0, amount=999
    ),  # filtered out, though not a test account
    payment(7, "2022-10-01 13:00", sender=4, currency_code=430, amount=3_000_000_000),
    payment(
        8, "2022-10-01 14:00", sender=5, currency_code=420, amount=70
    ),  # reporting currency has no identity rate
    payment(
        9, "2022-10-01 15:00", sender=6, currency_code=450, amount=80
    ),  # no valid rate
    payment(
        10, "2022-10-01 16:00", sender=7, currency_code=430, amount=10, country=None
    ),  # invalid duplicate
    payment(10, "2022-10-01 16:00", sender=7, currency_code=430, amount=10),
    payment(11, "2022-10-01 23:59:59.999600"),  # rounds up to the next day
    payment(12, "2022-10-01 17:00", country="two\nlines"),  # rejected
]
MART = [
    metric("2022-10-01", 410, "256.500", 4, "1.333", 3),
    metric("2022-10-01", 430, "3165000010.550", 2, "1.000", 2),
    metric("2022-10-02", 410, "210.000", 2, "2.000", 1),
]
