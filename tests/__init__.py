"""Tests of the siteworks jobs; TEST_DATA_DIR names the folder of the table sets."""
