"""Machine reliability analyses: incidents, time between failures and cascading failures."""
