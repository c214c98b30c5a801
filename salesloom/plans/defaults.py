"""Default parameter values for the built-in queries."""

from datetime import date, datetime

TOP_MANAGER = "E1"
ADMIN = "E2"
STOCKIST_CODE = "W0000002"
HQ_CODE = "T000002"

FISCAL_YEAR = 2026
CURRENT_MONTH = 9
UPLOAD_TIME = datetime(2027, 1, 7, 9)

# Models train on data up to this cutoff; the latest quarter is held out for evaluation.
LAST_TRAINING_MONTH = 6
TRAINING_CUTOFF = date(2026, 10, 1)
