"""Test suite. All names, handles, references and malformed lines in the tests are synthetic."""
