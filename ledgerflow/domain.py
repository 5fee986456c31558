"""Business constants shared across jobs. Statuses and types are always compared by exact match."""

from datetime import date

# The currency that turnover is reported in, and the day on which daily loading began.
REPORTING_CURRENCY = 420
FIRST_BUSINESS_DAY = date(2022, 10, 1)

# Operation statuses.
QUEUED = "queued"
PROCESSING = "processing"
DONE = "done"
BLOCKED = "blocked"
REVERSED = "reversed"
OPEN_STATUSES = (QUEUED, PROCESSING)
FINAL_STATUSES = (DONE, BLOCKED)

# Transaction types with job-specific handling.
PURCHASE = "purchase"
TRANSFER = "transfer"
BILL = "bill"
CASH_OUT = "cash_out"
REFUND = "refund"

# Readable aliases for columns with unclear physical names.
SENDER = "account_number_from"
RECIPIENT = "account_number_to"
RATE = "currency_with_div"
