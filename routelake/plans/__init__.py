"""Query plans: the questions the trip data answers, as DataFrame functions."""
