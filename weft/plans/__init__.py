"""Jobs over the raw tables of a data folder, one function per report or table change."""
