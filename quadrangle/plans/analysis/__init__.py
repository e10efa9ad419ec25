"""Analyses of tuition, outcomes and institutions that the dashboard does not cover."""
