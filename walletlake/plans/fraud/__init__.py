"""Fraud and compliance: suspicious patterns in transfers, limits, handsets and identities."""
