"""Test helpers. All people, addresses and numbers in the test data are synthetic."""
