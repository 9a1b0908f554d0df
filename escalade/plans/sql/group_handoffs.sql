SELECT Originating_Group, Destination_Group, count(*) AS rows, count(DISTINCT SR_Num) AS requests FROM escalations GROUP BY Originating_Group, Destination_Group
