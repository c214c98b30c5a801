"""Column expressions shared by the operators: text cleaning, the fiscal calendar, money and sheet cells."""
