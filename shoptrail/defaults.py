"""Default job parameters."""

# Default analysis scope: one month, and the page flow from the home page to checkout.
START_DATE = "2019-06-01"
END_DATE = "2019-06-30"
HOME_PAGE = 1
CHECKOUT_FLOW = (1, 2, 3, 4, 5, 6, 7)

# Number of clicks on one ad in one day at which a user is blacklisted.
BAN_THRESHOLD = 100

# Lower bounds of the session distribution buckets, in steps and in seconds.
STEP_EDGES = (1, 4, 7, 10, 30, 60)
DURATION_EDGES = (0, 1, 10, 30, 60, 180, 600, 1800)

# Shopping behaviour models are trained on data before this date.
TRAIN_CUTOFF_DATE = "2019-06-24"
