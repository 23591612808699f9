"""Jobs: JSON recipes and their runner, the contact-centre facts and analyses, incremental runs."""
