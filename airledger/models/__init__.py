"""Models trained on the stored flights.

Models are fitted by aggregation, and their parameters are kept in tables that are joined to the flights at prediction
time. Neither the training data nor a model has to fit on a single machine.
"""

from datetime import date

HOLDOUT_START_DATE = date(2024, 3, 18)
"""Default train/test split: models train on data before this date and predict on data from this date onward."""
