"""Generic DataFrame operators that tolerate heavy key skew."""
