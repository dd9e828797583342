"""Models that predict how long a ride will take."""
