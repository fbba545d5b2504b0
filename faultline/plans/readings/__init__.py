"""Machine and sensor health analyses based on temperature and vibration readings."""
