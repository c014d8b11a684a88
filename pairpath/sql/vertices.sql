SELECT src AS node FROM links UNION SELECT dst FROM links
