"""Formulas, as functions from columns to columns."""
