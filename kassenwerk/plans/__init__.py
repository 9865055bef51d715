"""Composed plans: the layered warehouse and the load pipeline that writes it."""
