"""Generic DataFrame operators for labelled or scored data, with configurable column names."""
