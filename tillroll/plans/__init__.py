"""Jobs that wire feed tables to operators, and where their outputs are stored."""
