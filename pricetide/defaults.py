"""Default coin and date range for queries."""

import datetime

LEAD_COIN_ID = "quorlin"
LEAD_COIN_NAME = "Quorlin"
FROM_DATE = datetime.date(2024, 6, 1)
TO_DATE = datetime.date(2024, 10, 1)
