SELECT min(First_Name) AS First_Name, min(Last_Name) AS Last_Name, Birth_Date, count(*) AS duplicate_count
FROM clean_customers GROUP BY lower(First_Name), lower(Last_Name), Birth_Date HAVING count(*) > 1
