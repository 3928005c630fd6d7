"""Generic DataFrame operators, independent of any specific table, town or election."""
