"""Row operators: quality split, survivors, duplicates, unions and graph walks."""
